-- Feature list (position first, then attributes in ascending id) and 0/1 target.
SELECT player_id, position_id,
       CAST(CASE WHEN potential_label = 'highlighted' THEN 1 ELSE 0 END AS INTEGER) AS label,
       [CAST(position_id AS DOUBLE), *COLUMNS(* EXCLUDE (player_id, position_id, potential_label))]
           AS features,
       ['position_id', '4810', '4813', '4816', '4819', '4822', '4825', '4828', '4831', '4834',
        '4837', '4840', '4843', '4846', '4849', '4852', '4855', '4858', '4861', '4864', '4867',
        '4870', '4873', '4876', '4879', '4882', '4885', '4888', '4891', '4894', '4897']
           AS feature_names
FROM feature_table
