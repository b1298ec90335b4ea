-- Running rates, over the children's appointments that have a booking.
-- uses: described_bookings
SELECT *,
  row_number() OVER by_specialty - 1 AS visits, (sum(no_show) OVER by_specialty)::BIGINT AS misses,
  if(visits = 0, 0.5, misses / visits) AS nsp_p,
  row_number() OVER overall - 1 AS visits_g, (sum(no_show) OVER overall)::BIGINT AS misses_g,
  if(visits_g = 0, 0.5, misses_g / visits_g) AS nsp_p_g
FROM (SELECT DISTINCT site, patient_id, appt_date, specialty, no_show FROM described_bookings WHERE no_show IS NOT NULL)
WINDOW by_specialty AS (PARTITION BY site, patient_id, specialty ORDER BY appt_date, no_show),
  overall AS (PARTITION BY site, patient_id ORDER BY appt_date, specialty, no_show)
