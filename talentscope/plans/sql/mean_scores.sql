-- Each average or highlighted wide row's plain mean score (non-NULL cells summed left
-- to right over the 30 outfield attributes) and its 0/1 label.
SELECT (coalesce("4810", 0) +
           coalesce("4813", 0) +
           coalesce("4816", 0) +
           coalesce("4819", 0) +
           coalesce("4822", 0) +
           coalesce("4825", 0) +
           coalesce("4828", 0) +
           coalesce("4831", 0) +
           coalesce("4834", 0) +
           coalesce("4837", 0) +
           coalesce("4840", 0) +
           coalesce("4843", 0) +
           coalesce("4846", 0) +
           coalesce("4849", 0) +
           coalesce("4852", 0) +
           coalesce("4855", 0) +
           coalesce("4858", 0) +
           coalesce("4861", 0) +
           coalesce("4864", 0) +
           coalesce("4867", 0) +
           coalesce("4870", 0) +
           coalesce("4873", 0) +
           coalesce("4876", 0) +
           coalesce("4879", 0) +
           coalesce("4882", 0) +
           coalesce("4885", 0) +
           coalesce("4888", 0) +
           coalesce("4891", 0) +
           coalesce("4894", 0) +
           coalesce("4897", 0)) / (CAST("4810" IS NOT NULL AS INTEGER) +
           CAST("4813" IS NOT NULL AS INTEGER) +
           CAST("4816" IS NOT NULL AS INTEGER) +
           CAST("4819" IS NOT NULL AS INTEGER) +
           CAST("4822" IS NOT NULL AS INTEGER) +
           CAST("4825" IS NOT NULL AS INTEGER) +
           CAST("4828" IS NOT NULL AS INTEGER) +
           CAST("4831" IS NOT NULL AS INTEGER) +
           CAST("4834" IS NOT NULL AS INTEGER) +
           CAST("4837" IS NOT NULL AS INTEGER) +
           CAST("4840" IS NOT NULL AS INTEGER) +
           CAST("4843" IS NOT NULL AS INTEGER) +
           CAST("4846" IS NOT NULL AS INTEGER) +
           CAST("4849" IS NOT NULL AS INTEGER) +
           CAST("4852" IS NOT NULL AS INTEGER) +
           CAST("4855" IS NOT NULL AS INTEGER) +
           CAST("4858" IS NOT NULL AS INTEGER) +
           CAST("4861" IS NOT NULL AS INTEGER) +
           CAST("4864" IS NOT NULL AS INTEGER) +
           CAST("4867" IS NOT NULL AS INTEGER) +
           CAST("4870" IS NOT NULL AS INTEGER) +
           CAST("4873" IS NOT NULL AS INTEGER) +
           CAST("4876" IS NOT NULL AS INTEGER) +
           CAST("4879" IS NOT NULL AS INTEGER) +
           CAST("4882" IS NOT NULL AS INTEGER) +
           CAST("4885" IS NOT NULL AS INTEGER) +
           CAST("4888" IS NOT NULL AS INTEGER) +
           CAST("4891" IS NOT NULL AS INTEGER) +
           CAST("4894" IS NOT NULL AS INTEGER) +
           CAST("4897" IS NOT NULL AS INTEGER)) AS score,
       CASE WHEN potential_label = 'highlighted' THEN 1 ELSE 0 END AS label
FROM feature_table
WHERE potential_label IN ('average', 'highlighted')
