-- The cross-validation reports as one long table.
-- uses: report_numbers
SELECT study_id, model_name, split_part(key, '_', 1) AS split, regexp_replace(key, '^(test|train)_', '') AS metric,
  place AS fold, number AS score
FROM report_numbers WHERE kind = 'cross_val' AND regexp_matches(key, '^(test|train)_')
