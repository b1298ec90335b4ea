-- The side sheets and interviews stacked, each row with its key.
SELECT source_table, row_id, site, sheet, attempts, answered,
  nullif(nullif(COLUMNS(['comentario', 'sent', 'estadocita', 'nsp', 'recorded', 'action_received', 'timing', 'helped',
    'obs', 'no_show_reason', 'liked_method']), ''), 'nan'),
  CASE WHEN regexp_full_match(horacita, '(\d{4}-\d\d-\d\d )?([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
    THEN epoch(try_cast(split_part(horacita, ' ', -1) AS TIME))::INT END AS appt_sec,
  if(site = 'referral', json_array(nullif(nullif(rut, ''), 'nan'), fechacita, appt_sec), json_array(appt_no))::VARCHAR
    AS key
FROM (SELECT 'trial_lists' AS source_table, * FROM trial_lists
  UNION ALL BY NAME SELECT 'trial_interviews' AS source_table, * FROM trial_interviews)
