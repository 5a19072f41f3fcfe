-- The merged catalogue and the current ratings with its genres; needs feed and movie_lines.
new_movies AS (
  SELECT movie_id, title, genres,
         row_number() OVER (PARTITION BY movie_id ORDER BY file_name DESC, line_no DESC) AS rn
  FROM ml_parsed WHERE movie_id IS NOT NULL
),
catalogue AS (
  SELECT movie_id, title, genres FROM movies
  UNION ALL
  SELECT movie_id, title, genres FROM new_movies
  WHERE rn = 1 AND movie_id NOT IN (SELECT movie_id FROM movies)
),
current_rows AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC) AS rn
  FROM (SELECT user_id, movie_id, rating, ts FROM ratings
        UNION ALL SELECT user_id, movie_id, rating, ts FROM feed_valid)
),
current_joined AS (
  SELECT r.user_id, r.movie_id, r.rating, r.ts, c.genres
  FROM current_rows r LEFT JOIN catalogue c ON r.movie_id = c.movie_id WHERE rn = 1
)
