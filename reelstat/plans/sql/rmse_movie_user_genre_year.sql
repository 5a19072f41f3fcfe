-- Test error: Movie + User + Genre + Year Effects Model.
-- uses: splits
-- uses: effects train 0 e
t AS (SELECT *, CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS year FROM test),
p AS (SELECT t.rating, (SELECT mu FROM e_mu) + m.effect + u.effect + g.effect + y.effect AS prediction FROM t LEFT JOIN e_movie m ON t.movie_id = m.movie_id LEFT JOIN e_user u ON t.user_id = u.user_id LEFT JOIN e_genres g ON t.genres IS NOT DISTINCT FROM g.genres LEFT JOIN e_year y ON t.year IS NOT DISTINCT FROM y.year)
SELECT 'Movie + User + Genre + Year Effects Model' AS method,
       CASE WHEN count(*) > 0 AND count(prediction) = count(*)
            THEN sqrt(avg((rating - prediction) ^ 2)) END AS rmse
FROM p
