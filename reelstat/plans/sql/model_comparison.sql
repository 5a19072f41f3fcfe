-- The nine candidate models' test errors in report order.
-- uses: splits
-- uses: grid train g
c0 AS (
  SELECT l.lam,
         CASE WHEN count(*) > 0 AND count((SELECT mu FROM g_mu)) = count(*)
              THEN sqrt(avg((t.rating - ((SELECT mu FROM g_mu))) ^ 2)) END AS rmse
  FROM (SELECT *, CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS year FROM test) t CROSS JOIN g_lams l 
  GROUP BY l.lam
),
c1 AS (
  SELECT l.lam,
         CASE WHEN count(*) > 0 AND count((SELECT mu FROM g_mu) + m.effect) = count(*)
              THEN sqrt(avg((t.rating - ((SELECT mu FROM g_mu) + m.effect)) ^ 2)) END AS rmse
  FROM (SELECT *, CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS year FROM test) t CROSS JOIN g_lams l LEFT JOIN g_movie m ON t.movie_id = m.movie_id AND m.lam = l.lam
  GROUP BY l.lam
),
c2 AS (
  SELECT l.lam,
         CASE WHEN count(*) > 0 AND count((SELECT mu FROM g_mu) + m.effect + u.effect) = count(*)
              THEN sqrt(avg((t.rating - ((SELECT mu FROM g_mu) + m.effect + u.effect)) ^ 2)) END AS rmse
  FROM (SELECT *, CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS year FROM test) t CROSS JOIN g_lams l LEFT JOIN g_movie m ON t.movie_id = m.movie_id AND m.lam = l.lam LEFT JOIN g_user u ON t.user_id = u.user_id AND u.lam = l.lam
  GROUP BY l.lam
),
c3 AS (
  SELECT l.lam,
         CASE WHEN count(*) > 0 AND count((SELECT mu FROM g_mu) + m.effect + u.effect + ge.effect) = count(*)
              THEN sqrt(avg((t.rating - ((SELECT mu FROM g_mu) + m.effect + u.effect + ge.effect)) ^ 2)) END AS rmse
  FROM (SELECT *, CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS year FROM test) t CROSS JOIN g_lams l LEFT JOIN g_movie m ON t.movie_id = m.movie_id AND m.lam = l.lam LEFT JOIN g_user u ON t.user_id = u.user_id AND u.lam = l.lam LEFT JOIN g_genres ge ON t.genres IS NOT DISTINCT FROM ge.genres AND ge.lam = l.lam
  GROUP BY l.lam
),
c4 AS (
  SELECT l.lam,
         CASE WHEN count(*) > 0 AND count((SELECT mu FROM g_mu) + m.effect + u.effect + ge.effect + y.effect) = count(*)
              THEN sqrt(avg((t.rating - ((SELECT mu FROM g_mu) + m.effect + u.effect + ge.effect + y.effect)) ^ 2)) END AS rmse
  FROM (SELECT *, CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS year FROM test) t CROSS JOIN g_lams l LEFT JOIN g_movie m ON t.movie_id = m.movie_id AND m.lam = l.lam LEFT JOIN g_user u ON t.user_id = u.user_id AND u.lam = l.lam LEFT JOIN g_genres ge ON t.genres IS NOT DISTINCT FROM ge.genres AND ge.lam = l.lam LEFT JOIN g_year y ON t.year IS NOT DISTINCT FROM y.year AND y.lam = l.lam
  GROUP BY l.lam
),
best AS (
  SELECT depth, min(rmse) AS rmse FROM (
    SELECT 2 AS depth, rmse FROM c2 UNION ALL SELECT 3, rmse FROM c3 UNION ALL SELECT 4, rmse FROM c4
  ) GROUP BY depth
)
SELECT 1 AS step, 'Just the average' AS method, (SELECT rmse FROM c0 WHERE lam = 0) AS rmse
UNION ALL SELECT 2, 'Movie Effect Model', (SELECT rmse FROM c1 WHERE lam = 0)
UNION ALL SELECT 3, 'Movie + User Effects Model', (SELECT rmse FROM c2 WHERE lam = 0)
UNION ALL SELECT 4, 'Regularized Movie Effect Model', (SELECT rmse FROM c1 WHERE lam = 3)
UNION ALL SELECT 5, 'Regularized Movie + User Effect Model', (SELECT rmse FROM best WHERE depth = 2)
UNION ALL SELECT 6, 'Movie + User + Genre Effects Model', (SELECT rmse FROM c3 WHERE lam = 0)
UNION ALL SELECT 7, 'Regularized Movie + User + Genre Effect Model', (SELECT rmse FROM best WHERE depth = 3)
UNION ALL SELECT 8, 'Movie + User + Genre + Year Effects Model', (SELECT rmse FROM c4 WHERE lam = 0)
UNION ALL SELECT 9, 'Regularized Movie + User + Genre + Year Effect Model', (SELECT rmse FROM best WHERE depth = 4)
