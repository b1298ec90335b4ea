-- Each model's confusion counts, rates, and area by the rank-sum formula.
-- uses: usable_scores
WITH ranked AS (
  SELECT *, rank() OVER (PARTITION BY site, model_name ORDER BY p1)
    + (count(*) OVER (PARTITION BY site, model_name, p1) - 1) / 2 AS mid_rank
  FROM usable_scores)
SELECT site, model_name,
  count(*) FILTER (truth = 1 AND predicted = 1) AS tp, count(*) FILTER (truth = 0 AND predicted = 1) AS fp,
  count(*) FILTER (truth = 1) - tp AS fn, count(*) FILTER (truth = 0) - fp AS tn,
  tp / nullif(tp + fn, 0) AS tpr, tn / nullif(tn + fp, 0) AS tnr, tp / nullif(tp + fp, 0) AS ppv,
  tn / nullif(tn + fn, 0) AS npv, 1 - tnr AS fpr, 1 - tpr AS fnr, 1 - ppv AS fdr,
  2 * tp / greatest(2 * tp + fp + fn, 1) AS f1, 5 * tp / greatest(5 * tp + 4 * fn + fp, 1) AS f2,
  sqrt(tpr * tnr) AS geometric_mean, avg(truth) AS nsp_i_p, avg(predicted) AS calls_p, fn / count(*) AS nsp_f_p,
  tpr AS reduction_p, tpr * (1 - calls_p) AS cost_effectiveness, tpr / nullif(calls_p, 0) AS cost_effectiveness_2,
  (sum(mid_rank * truth) - sum(truth) * (sum(truth) + 1) / 2) / nullif(sum(truth) * sum(1 - truth), 0) AS roc_auc
FROM ranked GROUP BY site, model_name
