-- Ratings with the rating instant and its UTC year.
SELECT user_id, movie_id, rating, ts, make_timestamp(ts * 1000000) AS rated_at, CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS year
FROM ratings
