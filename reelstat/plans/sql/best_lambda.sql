-- Best penalty of each tuning curve (smallest penalty on a tie).
-- uses: splits
-- uses: grid train g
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
allc AS (SELECT 2 AS depth, * FROM c2 UNION ALL SELECT 3, * FROM c3 UNION ALL SELECT 4, * FROM c4),
ranked AS (
  SELECT depth, lam, rmse,
         row_number() OVER (PARTITION BY depth ORDER BY rmse NULLS LAST, lam) AS rn
  FROM allc
)
SELECT depth, CASE WHEN rmse IS NOT NULL THEN lam END AS lam, rmse FROM ranked WHERE rn = 1
