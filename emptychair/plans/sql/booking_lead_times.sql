-- The lead time of each matching pair of appointment and booking.
-- uses: consolidate_pediatric_with_bookings
SELECT row_id, booking_id, patient_id, appt_date, booked_at,
  floor((epoch_us(appt_date::TIMESTAMP) - epoch_us(booked_at)) / 604800e6)::INT AS lead_weeks
FROM consolidate_pediatric_with_bookings
