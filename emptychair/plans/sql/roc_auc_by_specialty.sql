-- Areas by the rank-sum formula, ranked within each site and specialty.
-- uses: usable_scores
WITH ranked AS (
  SELECT *, rank() OVER (PARTITION BY site, specialty, model_name ORDER BY p1)
    + (count(*) OVER (PARTITION BY site, specialty, model_name, p1) - 1) / 2 AS mid_rank
  FROM usable_scores),
areas AS (
  SELECT site, specialty, model_name, sum(truth)::BIGINT AS positives, sum(1 - truth)::BIGINT AS negatives,
    (sum(mid_rank * truth) - sum(truth) * (sum(truth) + 1) / 2) / nullif(sum(truth) * sum(1 - truth), 0) AS roc_auc
  FROM ranked GROUP BY ALL)
SELECT *, (row_number() OVER best_first)::INT AS auc_rank FROM areas
WINDOW best_first AS (PARTITION BY site, specialty ORDER BY round(roc_auc, 12) DESC NULLS LAST, model_name)
