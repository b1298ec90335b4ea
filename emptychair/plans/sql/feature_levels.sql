-- The slot and size of every level.
-- uses: case_levels
SELECT feature, level_name, (row_number() OVER (ORDER BY place, level_name) + 1)::INT AS slot, count(row_id) AS n_cases
FROM (
  SELECT * FROM case_levels WHERE level_name IS NOT NULL
  UNION ALL SELECT NULL, 5, 'age_band',
    unnest(['lactante', 'infante_1', 'infante_2', 'adolescente', 'joven', 'adulto', 'adulto mayor']))
GROUP BY place, feature, level_name
