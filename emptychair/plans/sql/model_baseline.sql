-- The training set's class shares, for every test case.
-- uses: training_sets
SELECT row_id, no_show, (p1 > 0.5)::INT AS prediction, 1 - p1 AS p0, p1
FROM (SELECT *, avg(no_show) FILTER (split = 'train') OVER () AS p1 FROM training_sets)
WHERE split = 'test' AND p1 IS NOT NULL
