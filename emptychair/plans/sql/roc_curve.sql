-- The corners of each model's ROC curve.
-- uses: usable_scores
WITH points AS (
  SELECT DISTINCT site, model_name, p1 AS threshold,
    (sum(truth) OVER down)::BIGINT AS tp, (sum(1 - truth) OVER down)::BIGINT AS fp
  FROM usable_scores WINDOW down AS (PARTITION BY site, model_name ORDER BY p1 DESC)),
corners AS (
  SELECT * FROM points WINDOW down AS (PARTITION BY site, model_name ORDER BY threshold DESC)
  QUALIFY coalesce(lag(tp) OVER down + lead(tp) OVER down != 2 * tp
    OR lag(fp) OVER down + lead(fp) OVER down != 2 * fp, true)
  UNION ALL SELECT DISTINCT site, model_name, NULL, 0, 0 FROM points)
SELECT site, model_name, row_number() OVER (PARTITION BY site, model_name ORDER BY tp + fp) - 1 AS point_no,
  threshold, tp, fp, tp / nullif(max(tp) OVER model, 0) AS tpr, fp / nullif(max(fp) OVER model, 0) AS fpr
FROM corners WINDOW model AS (PARTITION BY site, model_name)
