-- All sites' appointments with a three-valued label.
-- uses: consolidate_regional, consolidate_referral, consolidate_pediatric
SELECT site, row_id, patient_id, birth_date, sex, district, insurance, specialty, visit_type, professional_type,
  service_code, appt_date, appt_sec, status, booked_at,
  CASE WHEN site = 'regional' THEN (confirmed_at IS NULL)::INT
    WHEN status = 'Atendido' THEN 0 WHEN status = 'No Atendido' THEN 1 END AS no_show
FROM (
  SELECT 'regional' AS site, * FROM consolidate_regional
  UNION ALL BY NAME SELECT 'referral' AS site, * FROM consolidate_referral
  UNION ALL BY NAME SELECT 'pediatric' AS site, * FROM consolidate_pediatric)
