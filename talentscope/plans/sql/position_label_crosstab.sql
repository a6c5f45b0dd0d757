-- Wide rows per position and verdict with the highlighted share.
SELECT position_id,
       count(*) FILTER (WHERE potential_label = 'average') AS n_average,
       count(*) FILTER (WHERE potential_label = 'highlighted') AS n_highlighted,
       coalesce(count(*) FILTER (WHERE potential_label = 'highlighted')
                / nullif(count(*) FILTER (WHERE potential_label IN ('average', 'highlighted')), 0), 0.0)
           AS highlighted_share
FROM feature_table GROUP BY position_id
