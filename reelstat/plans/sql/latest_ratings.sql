-- One current rating per user and movie after merging the feed.
-- uses: feed
all_rows AS (
  SELECT user_id, movie_id, rating, ts FROM ratings
  UNION ALL SELECT user_id, movie_id, rating, ts FROM feed_valid
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC) AS rn
  FROM all_rows
)
SELECT user_id, movie_id, rating, ts FROM ranked WHERE rn = 1
