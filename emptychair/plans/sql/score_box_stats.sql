-- The box plot of each model's F2.
-- uses: f2_scores
WITH boxes AS (
  SELECT study_id, model_name, avg(score) AS mean_score, list(score ORDER BY score) AS scores,
    quantile_cont(score, 0.25) AS q1, quantile_cont(score, 0.5) AS q2, quantile_cont(score, 0.75) AS q3,
    q1 - 1.5 * (q3 - q1) - 1e-12 AS low, q3 + 1.5 * (q3 - q1) + 1e-12 AS high
  FROM f2_scores GROUP BY study_id, model_name)
SELECT study_id, model_name, mean_score,
  (row_number() OVER (PARTITION BY study_id ORDER BY round(mean_score, 12), model_name))::INT AS plot_order, q1, q2, q3,
  least(q1, list_min([s FOR s IN scores IF s BETWEEN low AND high])) AS whisker_low,
  greatest(q3, list_max([s FOR s IN scores IF s BETWEEN low AND high])) AS whisker_high,
  [s FOR s IN scores IF s NOT BETWEEN low AND high] AS outliers
FROM boxes
