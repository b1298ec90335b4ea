-- Each children's appointment once per booking that matches it.
-- uses: consolidate_pediatric, usable_bookings
SELECT a.row_id, b.booking_id, a.* EXCLUDE (row_id), b.fechareserva AS booked_at
FROM consolidate_pediatric a JOIN usable_bookings b
  ON a.birth_date = b.fechanac AND a.appt_date = b.fechacita AND a.service_code = b.codprestacion
