-- Mean score per attribute for each (player, position, verdict), one column per attribute.
-- The column list is the 30 outfield attributes of the attribute catalogue.
PIVOT (
    SELECT player_id, position_id, potential_label, attribute_id, attribute_value
    FROM outfield_ratings
    WHERE player_id IS NOT NULL AND position_id IS NOT NULL
      AND potential_label IS NOT NULL AND attribute_value IS NOT NULL
) ON attribute_id IN (
    4810, 4813, 4816, 4819, 4822, 4825, 4828, 4831, 4834, 4837,
    4840, 4843, 4846, 4849, 4852, 4855, 4858, 4861, 4864, 4867,
    4870, 4873, 4876, 4879, 4882, 4885, 4888, 4891, 4894, 4897
) USING avg(attribute_value) GROUP BY player_id, position_id, potential_label
