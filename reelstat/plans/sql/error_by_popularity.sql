-- Validation errors by the power of ten of the movie's and the user's development rows.
-- uses: splits
-- uses: effects dev 5 f
v AS (SELECT *, CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS year FROM validation),
e AS (
  SELECT v.rating - ((SELECT mu FROM f_mu) + m.effect + u.effect + g.effect + y.effect) AS error,
         (SELECT count(*) FROM dev d WHERE d.movie_id = v.movie_id) AS n_movie,
         (SELECT count(*) FROM dev d WHERE d.user_id = v.user_id) AS n_user
  FROM v LEFT JOIN f_movie m ON v.movie_id = m.movie_id
         LEFT JOIN f_user u ON v.user_id = u.user_id
         LEFT JOIN f_genres g ON v.genres IS NOT DISTINCT FROM g.genres
         LEFT JOIN f_year y ON v.year IS NOT DISTINCT FROM y.year
),
k AS (
  SELECT 'movie' AS kind, CAST(floor(log10(n_movie)) AS INTEGER) AS magnitude, error FROM e
  UNION ALL
  SELECT 'user', CAST(floor(log10(n_user)) AS INTEGER), error FROM e
)
SELECT kind, magnitude, count(*) AS n,
       CASE WHEN count(error) = count(*) THEN avg(error) END AS mean_error,
       CASE WHEN count(error) = count(*) THEN sqrt(avg(error * error)) END AS rmse
FROM k GROUP BY kind, magnitude
