-- The lowest step with the least error, or step 50.
-- uses: threshold_sweep
WITH entries AS (
  SELECT *, if(step > 50 AND calls_p > 0.1::DOUBLE, error, NULL) AS entry FROM threshold_sweep),
finalists AS (
  SELECT * FROM entries QUALIFY step = 50 OR entry <= min(entry) OVER (PARTITION BY site, model_name) + 1e-12)
SELECT site, model_name, step, threshold, calls_p, error, step = 50 AS fallback FROM finalists
QUALIFY row_number() OVER (PARTITION BY site, model_name ORDER BY fallback, step) = 1
