-- Count and mean rating of the valid feed lines per movie and UTC day of rating.
-- uses: feed
SELECT
  movie_id,
  DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day,
  COUNT(*) AS n,
  SUM(rating) / COUNT(*) AS mean_rating
FROM feed_valid
GROUP BY 1, 2
