-- Test error: Movie Effect Model.
-- uses: splits
-- uses: effects train 0 e
t AS (SELECT *, CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS year FROM test),
p AS (SELECT t.rating, (SELECT mu FROM e_mu) + m.effect AS prediction FROM t LEFT JOIN e_movie m ON t.movie_id = m.movie_id)
SELECT 'Movie Effect Model' AS method,
       CASE WHEN count(*) > 0 AND count(prediction) = count(*)
            THEN sqrt(avg((rating - prediction) ^ 2)) END AS rmse
FROM p
