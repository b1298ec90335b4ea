-- The keys that one sheet holds more than once.
-- uses: trial_base_rows, trial_side_rows
SELECT source_table, min(row_id) AS first_row_id, max(row_id) AS last_row_id, site, sheet, count(*) AS n_rows,
  site = 'referral' AND sheet NOT IN ('EstadoCitasGI', 'EstadoCitasGC') AS fatal
FROM (SELECT source_table, site, sheet, row_id, key FROM trial_side_rows
  UNION ALL SELECT 'trial_' || sheet_site, sheet_site, 'data', row_id, key FROM trial_base_rows)
GROUP BY source_table, site, sheet, key HAVING n_rows > 1
