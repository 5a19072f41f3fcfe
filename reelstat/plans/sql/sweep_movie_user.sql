-- Tuning curve of the 2-effect model over the penalty grid.
-- uses: splits
-- uses: grid train g
c AS (
  SELECT l.lam,
         CASE WHEN count(*) > 0 AND count((SELECT mu FROM g_mu) + m.effect + u.effect) = count(*)
              THEN sqrt(avg((t.rating - ((SELECT mu FROM g_mu) + m.effect + u.effect)) ^ 2)) END AS rmse
  FROM (SELECT *, CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS year FROM test) t CROSS JOIN g_lams l LEFT JOIN g_movie m ON t.movie_id = m.movie_id AND m.lam = l.lam LEFT JOIN g_user u ON t.user_id = u.user_id AND u.lam = l.lam
  GROUP BY l.lam
)
SELECT lam, rmse FROM c
