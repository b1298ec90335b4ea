-- Each children's appointment's matching bookings, and how many are its own.
-- uses: consolidate_pediatric, usable_bookings
SELECT row_id, count(booking_id) AS n_matches, count(*) FILTER (own) AS n_own,
  min(fechareserva) FILTER (own) AS own_booked_at,
  CASE WHEN n_matches = 0 THEN 'unmatched' WHEN n_own < n_matches THEN 'cross_matched'
    WHEN n_own > 1 THEN 'repeated' ELSE 'single' END AS finding
FROM (
  SELECT *, try_cast(trim(b.paid) AS DECIMAL(38, 12)) = a.patient_id::DECIMAL(38, 12) AS own
  FROM consolidate_pediatric a LEFT JOIN usable_bookings b
    ON a.birth_date = b.fechanac AND a.appt_date = b.fechacita AND a.service_code = b.codprestacion)
GROUP BY row_id
