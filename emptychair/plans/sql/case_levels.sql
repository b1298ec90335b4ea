-- One row per case and category, with the category's place.
-- uses: features_leak_free
SELECT row_id, unnest(range(10)) AS place,
  unnest(['sex', 'district', 'specialty', 'visit_type', 'professional_type', 'age_band', 'month_name', 'day_name',
    'appt_hour', 'lead_weeks']) AS feature,
  unnest([sex, district, specialty, visit_type, professional_type, age_band, month_name, day_name,
    appt_hour::VARCHAR, lead_weeks::VARCHAR]) AS level_name
FROM features_leak_free
