-- The tuned step per specialty, under three cost ratios.
-- uses: usable_scores
WITH counts AS (
  SELECT site, specialty, model_name, step, threshold,
    count(*) FILTER (truth = 1 AND p1 >= threshold) AS tp, count(*) FILTER (truth = 0 AND p1 >= threshold) AS fp,
    count(*) FILTER (truth = 1) - tp AS fn, count(*) FILTER (truth = 0) - fp AS tn,
    (tp + fp) / count(*) AS calls_p
  FROM (SELECT *, step * 0.01::DOUBLE AS threshold FROM (SELECT *, unnest(range(100))::INT AS step FROM usable_scores))
  GROUP BY site, specialty, model_name, step, threshold),
entries AS (
  SELECT *, (ratio_pct / 100 * fp / nullif(fp + tn, 0) + fn / nullif(tp + fn, 0)) / (ratio_pct / 100 + 1) AS error,
    if(step > 50 AND calls_p > 0.1::DOUBLE, error, NULL) AS entry
  FROM (SELECT *, unnest([25, 100, 400]) AS ratio_pct FROM counts)),
finalists AS (
  SELECT * FROM entries
  QUALIFY step = 50 OR entry <= min(entry) OVER (PARTITION BY site, specialty, model_name, ratio_pct) + 1e-12)
SELECT site, specialty, model_name, ratio_pct, step, threshold, calls_p, error, step = 50 AS fallback FROM finalists
QUALIFY row_number() OVER (PARTITION BY site, specialty, model_name, ratio_pct ORDER BY fallback, step) = 1
