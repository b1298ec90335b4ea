-- The latest readable report of each kind per study and model.
SELECT study_id, regexp_extract(file_name, '^(cross_val|grid_search)_([^.]*)', 1) AS kind,
  regexp_extract(file_name, '^(cross_val|grid_search)_([^.]*)', 2) AS model_name,
  arg_max(file_text, file_id)::JSON AS report
FROM archived_reports
WHERE regexp_matches(file_name, '^(cross_val|grid_search)_') AND suffix(file_name, '.json')
  AND json_valid(file_text) AND regexp_matches(file_text, '^\s*\{')
GROUP BY ALL
