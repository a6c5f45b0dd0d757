-- Stratified, unshuffled 10-fold assignment of the wide rows in key order.
WITH ranked AS (
    SELECT player_id, position_id, potential_label,
           row_number() OVER (PARTITION BY potential_label
                              ORDER BY player_id, position_id, potential_label) - 1 AS r
    FROM feature_table
), classes AS (
    SELECT potential_label, count(*) AS n,
           min(struct_pack(player_id := player_id, position_id := position_id, potential_label := potential_label)) AS first_key
    FROM feature_table GROUP BY potential_label
), offsets AS (
    SELECT potential_label, n, coalesce(sum(n) OVER (ORDER BY first_key
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS o
    FROM classes
), per_fold AS (
    SELECT potential_label, f,
           floor((o + n - 1 - f) / 10) - floor((o - 1 - f) / 10) AS cnt
    FROM offsets, range(10) t(f)
), ends AS (
    SELECT potential_label, f, sum(cnt) OVER (PARTITION BY potential_label ORDER BY f) AS fold_end
    FROM per_fold
)
SELECT r.player_id, r.position_id, r.potential_label,
       CAST((SELECT count(*) FROM ends e WHERE e.potential_label = r.potential_label AND e.fold_end <= r.r)
            AS INTEGER) AS fold
FROM ranked r
