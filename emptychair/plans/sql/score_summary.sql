-- Mean, deviation and interval of each model's F2.
-- uses: f2_scores
SELECT study_id, model_name, count(*)::INT AS n_folds, list(score ORDER BY fold) AS scores, avg(score) AS mean_score,
  stddev_pop(score) AS sd, mean_score - 1.959963984540054 * sd AS interval_low,
  mean_score + 1.959963984540054 * sd AS interval_high
FROM f2_scores GROUP BY study_id, model_name
