-- Consecutive folds within each class of the training set.
-- uses: training_sets
SELECT row_id, no_show, (ntile(3) OVER class - 1)::INT AS fold_3, (ntile(10) OVER class - 1)::INT AS fold_10
FROM training_sets WHERE split = 'train'
WINDOW class AS (PARTITION BY no_show ORDER BY seq)
