-- Current ratings with the feed that differ from those without it.
-- uses: feed
old AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC) AS rn
  FROM ratings
),
new AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC) AS rn
  FROM (SELECT user_id, movie_id, rating, ts FROM ratings
        UNION ALL SELECT user_id, movie_id, rating, ts FROM feed_valid)
)
SELECT n.user_id, n.movie_id, CASE WHEN o.rn IS NULL THEN 'added' ELSE 'replaced' END AS change,
       n.rating, n.ts, o.rating AS old_rating, o.ts AS old_ts
FROM new n LEFT JOIN old o ON o.user_id = n.user_id AND o.movie_id = n.movie_id AND o.rn = 1
WHERE n.rn = 1 AND (o.rn IS NULL OR n.rating <> o.rating OR n.ts IS DISTINCT FROM o.ts)
