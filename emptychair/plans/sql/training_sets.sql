-- The chronological split.
-- uses: features_leak_free
SELECT row_id, appt_date, no_show, row_number() OVER (ORDER BY appt_date, row_id) AS seq,
  if(100 * seq > 67 * count(*) OVER (), 'test', 'train') AS split
FROM features_leak_free
