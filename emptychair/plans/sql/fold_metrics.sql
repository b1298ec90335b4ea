-- The eight fold metrics on ten stratified runs of each model's predictions.
-- uses: usable_scores
WITH folded AS (
  SELECT *, (ntile(10) OVER class - 1)::INT AS fold FROM usable_scores
  WINDOW class AS (PARTITION BY site, model_name, truth ORDER BY appt_at, case_id, p1, predicted)),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY site, model_name, fold ORDER BY p1)
    + (count(*) OVER (PARTITION BY site, model_name, fold, p1) - 1) / 2 AS mid_rank
  FROM folded),
counts AS (
  SELECT site, model_name, fold, count(*) AS n_rows,
    count(*) FILTER (truth = 1 AND predicted = 1) AS tp, count(*) FILTER (truth = 0 AND predicted = 1) AS fp,
    count(*) FILTER (truth = 1) - tp AS fn, count(*) FILTER (truth = 0) - fp AS tn,
    (sum(mid_rank * truth) - sum(truth) * (sum(truth) + 1) / 2) / nullif(sum(truth) * sum(1 - truth), 0) AS roc_auc
  FROM ranked GROUP BY site, model_name, fold)
SELECT site, model_name, fold, n_rows, (tp + tn) / n_rows AS accuracy,
  ((tp + fn) * 2 * tp / greatest(2 * tp + fp + fn, 1) + (tn + fp) * 2 * tn / greatest(2 * tn + fp + fn, 1)) / n_rows
    AS f1_weighted,
  ((tp + fn) * tp / greatest(tp + fp, 1) + (tn + fp) * tn / greatest(tn + fn, 1)) / n_rows AS precision_weighted,
  accuracy AS recall_weighted, roc_auc, 5 * tp / greatest(5 * tp + 4 * fn + fp, 1) AS f2,
  tp / nullif(tp + fn, 0) * (1 - (tp + fp) / n_rows) AS cost_effectiveness,
  sqrt(tp / nullif(tp + fn, 0) * tn / nullif(tn + fp, 0)) AS geometric_mean
FROM counts
