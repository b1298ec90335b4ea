-- The described children's appointments, once per matching booking.
-- uses: described_appointments, booking_lead_times
SELECT a.* EXCLUDE (lead_weeks), b.booking_id, b.lead_weeks
FROM described_appointments a JOIN booking_lead_times b USING (row_id)
WHERE a.site = 'pediatric'
