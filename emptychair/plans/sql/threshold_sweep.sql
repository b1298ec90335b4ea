-- Every prediction tried against each of the hundred thresholds.
-- uses: usable_scores
SELECT site, model_name, step, threshold,
  count(*) FILTER (truth = 1 AND p1 >= threshold) AS tp, count(*) FILTER (truth = 0 AND p1 >= threshold) AS fp,
  count(*) FILTER (truth = 1) - tp AS fn, count(*) FILTER (truth = 0) - fp AS tn,
  (tp + fp) / count(*) AS calls_p, (fp / nullif(fp + tn, 0) + fn / nullif(tp + fn, 0)) / 2 AS error
FROM (SELECT *, step * 0.01::DOUBLE AS threshold FROM (SELECT *, unnest(range(100))::INT AS step FROM usable_scores))
GROUP BY site, model_name, step, threshold
