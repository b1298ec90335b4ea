-- The archived predictions that can be evaluated.
SELECT * FROM archived_scores WHERE truth IN (0, 1) AND predicted IN (0, 1) AND p1 BETWEEN 0 AND 1 AND NOT isnan(p1)
