-- The chronological split within each specialty.
-- uses: features_leak_free, specialty_keys
SELECT row_id, specialty_key, no_show, row_number() OVER (PARTITION BY specialty_key ORDER BY appt_date, row_id) AS seq,
  if(100 * seq > 67 * count(*) OVER (PARTITION BY specialty_key), 'test', 'train') AS split
FROM features_leak_free JOIN specialty_keys USING (specialty)
QUALIFY count(*) OVER (PARTITION BY specialty_key) > 1
