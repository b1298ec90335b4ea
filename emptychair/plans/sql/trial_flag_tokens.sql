-- How often each spelling occurs in the yes-or-no fields.
-- uses: trial_side_rows, yes_no_spellings
SELECT site, field, token, flag, count(*) AS n_rows
FROM (SELECT site, unnest(['sent', 'nsp', 'recorded', 'action_received']) AS field,
    unnest([sent, nsp, recorded, action_received]) AS token
  FROM trial_side_rows)
LEFT JOIN yes_no_spellings USING (token)
WHERE token IS NOT NULL GROUP BY ALL
