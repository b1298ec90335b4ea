-- Each model's metrics at its tuned step, against its own classes.
-- uses: tune_threshold, performance_report
WITH tuned AS (
  SELECT site, model_name, threshold, tp, fp, fn, tn, tp / nullif(tp + fp, 0) AS ppv, tp / nullif(tp + fn, 0) AS tpr,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1, 5 * tp / greatest(5 * tp + 4 * fn + fp, 1) AS f2,
    sqrt(tpr * tn / nullif(tn + fp, 0)) AS geometric_mean, calls_p, fn / (tp + fp + fn + tn) AS nsp_f_p,
    tpr * (1 - calls_p) AS cost_effectiveness, tpr / nullif(calls_p, 0) AS cost_effectiveness_2
  FROM threshold_sweep SEMI JOIN tune_threshold USING (site, model_name, step))
SELECT t.*, round(t.cost_effectiveness - p.cost_effectiveness, 9) AS gain
FROM tuned t JOIN performance_report p USING (site, model_name)
