-- Holdout rows whose user and movie occur in the kept rows.
WITH breaks AS (
  SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS d FROM ratings
),
inner_breaks AS (SELECT CASE WHEN len(d) > 2 THEN d[2:len(d) - 1] ELSE [] END AS br FROM breaks),
strat AS (
  SELECT r.*, CAST(len(list_filter(i.br, lambda x: x < r.rating)) AS INTEGER) AS stratum
  FROM ratings r, inner_breaks i
),
ranked AS (
  SELECT s.*,
         row_number() OVER (PARTITION BY stratum
                            ORDER BY md5(concat_ws(':', '1:validation', user_id, movie_id)),
                                     user_id, movie_id, ts NULLS FIRST, rating) AS rn,
         count(*) OVER (PARTITION BY stratum) AS cnt
  FROM strat s
),
marked AS (
  SELECT user_id, movie_id, rating, ts, stratum, rn <= (cnt * 10 + 99) // 100 AS is_holdout FROM ranked
),
holdout AS (SELECT user_id, movie_id, rating, ts FROM marked WHERE is_holdout),
kept AS (
  SELECT * FROM holdout
  WHERE movie_id IN (SELECT movie_id FROM marked WHERE NOT is_holdout)
    AND user_id IN (SELECT user_id FROM marked WHERE NOT is_holdout)
)
SELECT * FROM kept
