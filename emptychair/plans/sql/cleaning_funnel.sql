-- The rows left at each site after each step.
-- uses: described_appointments, described_bookings
WITH failures AS (
  SELECT site, CASE WHEN no_show IS NULL THEN 4 WHEN site = 'pediatric' AND age NOT BETWEEN 0 AND 15 THEN 5
    WHEN lead_weeks NOT BETWEEN 0 AND 10 THEN 6 WHEN appt_hour NOT BETWEEN 8 AND 17 THEN 7 ELSE 8 END AS fails_at
  FROM (SELECT * FROM described_appointments WHERE site != 'pediatric'
    UNION ALL BY NAME SELECT * FROM described_bookings)),
extracts(site, size) AS (
  SELECT 'regional', count(*) FROM regional_extracts
  UNION ALL SELECT 'referral', count(*) FROM referral_extracts
  UNION ALL SELECT 'pediatric', count(*) FROM pediatric_extracts),
steps AS (
  SELECT site, step_no::INT AS step_no,
    ['read', 'complete', 'booked', 'resolved', 'age', 'lead', 'hour'][step_no] AS step_name,
    CASE step_no WHEN 1 THEN size
      WHEN 2 THEN (SELECT count(*) FROM described_appointments a WHERE a.site = e.site)
      ELSE (SELECT count(*) FROM failures f WHERE f.site = e.site AND fails_at > step_no) END AS n_rows
  FROM (SELECT *, unnest(range(1, 8)) AS step_no FROM extracts) e)
SELECT *, n_rows - lag(n_rows) OVER (PARTITION BY site ORDER BY step_no) AS n_change FROM steps
