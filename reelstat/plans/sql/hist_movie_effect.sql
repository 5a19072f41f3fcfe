-- Histogram of unregularized training movie effects.
-- uses: splits
-- uses: effects train 0 e
hx AS (SELECT x FROM (SELECT effect FROM e_movie) v(x) WHERE x IS NOT NULL),
hs AS (SELECT min(x) AS lo, max(x) AS hi FROM hx),
hw AS (SELECT CASE WHEN hi = lo THEN 0.1 ELSE (hi - lo) / (10 - 1) END AS w, lo, hi FROM hs WHERE lo IS NOT NULL),
ho AS (SELECT w, w / 2 + floor((lo - w / 2) / w) * w AS origin, hi FROM hw),
hb AS (SELECT CAST(greatest(0, ceil((x - origin) / w - 1e-8) - 1) AS INTEGER) AS bin FROM hx, ho),
hf AS (
  SELECT CAST(unnest(range(0, CAST(greatest(0, ceil((hi - origin) / w - 1e-8) - 1) AS BIGINT) + 1)) AS INTEGER) AS bin
  FROM ho
),
hc AS (SELECT bin, count(*) AS n FROM hb GROUP BY bin)
SELECT hf.bin, ho.origin + hf.bin * ho.w AS lo, ho.origin + hf.bin * ho.w + ho.w AS hi, coalesce(hc.n, 0) AS n
FROM hf CROSS JOIN ho LEFT JOIN hc ON hf.bin = hc.bin
