-- Development ratings by the movie's age in the year of rating.
-- uses: splits
a AS (
  SELECT movie_id, rating, avg(rating) OVER (PARTITION BY movie_id) AS movie_mean,
         CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER)
         - TRY_CAST(nullif(regexp_extract(title, '\(([0-9]{4})\) *$', 1), '') AS INTEGER) AS age
  FROM dev
)
SELECT age, count(*) AS n, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
       avg(rating - movie_mean) AS mean_deviation
FROM a GROUP BY age
