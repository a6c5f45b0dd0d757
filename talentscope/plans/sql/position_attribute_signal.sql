-- How far the two verdicts' mean cells lie apart, per position and attribute.
WITH cells AS (
  SELECT position_id, potential_label, attribute_id, avg(attribute_value) AS cell
  FROM outfield_ratings
  WHERE position_id IS NOT NULL AND potential_label IS NOT NULL AND attribute_value IS NOT NULL
  GROUP BY player_id, position_id, potential_label, attribute_id
), found AS (
  SELECT position_id, attribute_id,
    count(*) FILTER (potential_label = 'highlighted') AS n_highlighted, count(*) FILTER (potential_label = 'average') AS n_average,
    avg(cell) FILTER (potential_label = 'highlighted') AS mean_highlighted, avg(cell) FILTER (potential_label = 'average') AS mean_average,
    CASE WHEN min(cell) < max(cell) THEN stddev_pop(cell) END AS deviation
  FROM cells GROUP BY ALL
), apart AS (
  SELECT * EXCLUDE (deviation), (mean_highlighted - mean_average) / deviation AS separation FROM found
)
SELECT *, CASE WHEN separation IS NOT NULL THEN CAST(row_number() OVER (
  PARTITION BY position_id ORDER BY round(abs(separation), 9) DESC NULLS LAST, attribute_id) AS INTEGER) END AS signal_rank
FROM apart
