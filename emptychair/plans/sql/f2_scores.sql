-- The known F2 scores on left-out folds.
-- uses: fold_scores
SELECT * FROM fold_scores WHERE split = 'test' AND metric = 'f2_True' AND score IS NOT NULL
