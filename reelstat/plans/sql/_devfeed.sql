-- Development rows plus the valid feed rows joined to the catalogue.
devfeed AS (
  SELECT user_id, movie_id, rating, ts, title, genres FROM dev
  UNION ALL SELECT user_id, movie_id, rating, ts, title, genres FROM feed_joined
)
