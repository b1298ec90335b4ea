-- Each case's rates and the slots of its indicators.
-- uses: feature_levels
SELECT row_id, no_show, nsp_p, nsp_p_g, (SELECT count(*) + 2 FROM feature_levels)::INT AS width,
  list(slot ORDER BY slot) AS ones
FROM features_leak_free JOIN case_levels USING (row_id) JOIN feature_levels USING (feature, level_name)
GROUP BY row_id, no_show, nsp_p, nsp_p_g
