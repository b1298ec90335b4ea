-- Each site's daily calls under its most cost-effective tuned model.
-- uses: performance_at_tuned_threshold
WITH chosen AS (
  SELECT site, model_name, threshold FROM performance_at_tuned_threshold WHERE cost_effectiveness IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY site ORDER BY round(cost_effectiveness, 12) DESC, model_name) = 1),
calls AS (
  SELECT site, appt_at::DATE AS appt_date, case_id, model_name, threshold, max(p1) AS p1
  FROM usable_scores JOIN chosen USING (site, model_name) WHERE p1 >= threshold GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY site, appt_date ORDER BY p1 DESC, case_id) AS call_no FROM calls
