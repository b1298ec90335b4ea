-- Each training no-show's five nearest in its specialty, by brute force.
-- uses: training_sets_by_specialty
WITH no_shows AS (
  SELECT c.*, specialty_key FROM features_leak_free c JOIN training_sets_by_specialty USING (row_id)
  WHERE split = 'train' AND c.no_show = 1),
distances AS (
  SELECT a.row_id, specialty_key, b.row_id AS neighbour_id,
    round((pow(a.nsp_p - b.nsp_p, 2) + pow(a.nsp_p_g - b.nsp_p_g, 2)
      + 2 * ((a.sex != b.sex)::INT + (a.district != b.district)::INT + (a.visit_type != b.visit_type)::INT
        + (a.professional_type != b.professional_type)::INT + (a.month_name != b.month_name)::INT
        + (a.day_name != b.day_name)::INT + (a.appt_hour != b.appt_hour)::INT + (a.lead_weeks != b.lead_weeks)::INT)
      + coalesce(2 * (a.age_band != b.age_band)::INT, (a.age_band IS DISTINCT FROM b.age_band)::INT)
    )::DECIMAL(18, 13), 9)::DOUBLE AS squared_distance
  FROM no_shows a JOIN no_shows b USING (specialty_key) WHERE a.row_id != b.row_id)
SELECT row_id, (row_number() OVER (PARTITION BY row_id ORDER BY squared_distance, neighbour_id))::INT AS neighbour_no,
  specialty_key, neighbour_id, squared_distance
FROM distances QUALIFY neighbour_no <= 5
