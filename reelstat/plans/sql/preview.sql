-- The first six development rows in a fixed order.
-- uses: splits
SELECT row_number() OVER (ORDER BY user_id, movie_id, ts NULLS FIRST, rating) AS rank,
       user_id, movie_id, rating, ts, title, genres
FROM dev ORDER BY rank LIMIT 6
