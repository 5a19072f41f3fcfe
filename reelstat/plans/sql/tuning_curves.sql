-- Test error of every model depth at every penalty of the grid.
-- uses: splits
-- uses: grid train g
c0 AS (
  SELECT 0 AS depth, l.lam, count(*) AS n, count(*) - count((SELECT mu FROM g_mu)) AS n_missing,
         CASE WHEN count(*) > 0 AND count((SELECT mu FROM g_mu)) = count(*)
              THEN sqrt(avg((t.rating - ((SELECT mu FROM g_mu))) ^ 2)) END AS rmse
  FROM (SELECT *, CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS year FROM test) t CROSS JOIN g_lams l 
  GROUP BY l.lam
),
c1 AS (
  SELECT 1 AS depth, l.lam, count(*) AS n, count(*) - count((SELECT mu FROM g_mu) + m.effect) AS n_missing,
         CASE WHEN count(*) > 0 AND count((SELECT mu FROM g_mu) + m.effect) = count(*)
              THEN sqrt(avg((t.rating - ((SELECT mu FROM g_mu) + m.effect)) ^ 2)) END AS rmse
  FROM (SELECT *, CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS year FROM test) t CROSS JOIN g_lams l LEFT JOIN g_movie m ON t.movie_id = m.movie_id AND m.lam = l.lam
  GROUP BY l.lam
),
c2 AS (
  SELECT 2 AS depth, l.lam, count(*) AS n, count(*) - count((SELECT mu FROM g_mu) + m.effect + u.effect) AS n_missing,
         CASE WHEN count(*) > 0 AND count((SELECT mu FROM g_mu) + m.effect + u.effect) = count(*)
              THEN sqrt(avg((t.rating - ((SELECT mu FROM g_mu) + m.effect + u.effect)) ^ 2)) END AS rmse
  FROM (SELECT *, CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS year FROM test) t CROSS JOIN g_lams l LEFT JOIN g_movie m ON t.movie_id = m.movie_id AND m.lam = l.lam LEFT JOIN g_user u ON t.user_id = u.user_id AND u.lam = l.lam
  GROUP BY l.lam
),
c3 AS (
  SELECT 3 AS depth, l.lam, count(*) AS n, count(*) - count((SELECT mu FROM g_mu) + m.effect + u.effect + ge.effect) AS n_missing,
         CASE WHEN count(*) > 0 AND count((SELECT mu FROM g_mu) + m.effect + u.effect + ge.effect) = count(*)
              THEN sqrt(avg((t.rating - ((SELECT mu FROM g_mu) + m.effect + u.effect + ge.effect)) ^ 2)) END AS rmse
  FROM (SELECT *, CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS year FROM test) t CROSS JOIN g_lams l LEFT JOIN g_movie m ON t.movie_id = m.movie_id AND m.lam = l.lam LEFT JOIN g_user u ON t.user_id = u.user_id AND u.lam = l.lam LEFT JOIN g_genres ge ON t.genres IS NOT DISTINCT FROM ge.genres AND ge.lam = l.lam
  GROUP BY l.lam
),
c4 AS (
  SELECT 4 AS depth, l.lam, count(*) AS n, count(*) - count((SELECT mu FROM g_mu) + m.effect + u.effect + ge.effect + y.effect) AS n_missing,
         CASE WHEN count(*) > 0 AND count((SELECT mu FROM g_mu) + m.effect + u.effect + ge.effect + y.effect) = count(*)
              THEN sqrt(avg((t.rating - ((SELECT mu FROM g_mu) + m.effect + u.effect + ge.effect + y.effect)) ^ 2)) END AS rmse
  FROM (SELECT *, CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS year FROM test) t CROSS JOIN g_lams l LEFT JOIN g_movie m ON t.movie_id = m.movie_id AND m.lam = l.lam LEFT JOIN g_user u ON t.user_id = u.user_id AND u.lam = l.lam LEFT JOIN g_genres ge ON t.genres IS NOT DISTINCT FROM ge.genres AND ge.lam = l.lam LEFT JOIN g_year y ON t.year IS NOT DISTINCT FROM y.year AND y.lam = l.lam
  GROUP BY l.lam
)
SELECT * FROM c0 UNION ALL SELECT * FROM c1 UNION ALL SELECT * FROM c2 UNION ALL SELECT * FROM c3 UNION ALL SELECT * FROM c4
