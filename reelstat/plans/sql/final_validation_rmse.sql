-- Validation error of the four-effect model refitted on development at penalty 5.
-- uses: splits
-- uses: effects dev 5 f
v AS (SELECT *, CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS year FROM validation),
p AS (
  SELECT v.rating,
         (SELECT mu FROM f_mu) + m.effect + u.effect + g.effect + y.effect AS prediction
  FROM v LEFT JOIN f_movie m ON v.movie_id = m.movie_id
         LEFT JOIN f_user u ON v.user_id = u.user_id
         LEFT JOIN f_genres g ON v.genres IS NOT DISTINCT FROM g.genres
         LEFT JOIN f_year y ON v.year IS NOT DISTINCT FROM y.year
)
SELECT CASE WHEN count(*) > 0 AND count(prediction) = count(*)
            THEN sqrt(avg((rating - prediction) ^ 2)) END AS rmse
FROM p
