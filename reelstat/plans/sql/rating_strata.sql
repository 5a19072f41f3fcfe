-- Quartile stratum of every rating.
WITH breaks AS (
  SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS d FROM ratings
),
inner_breaks AS (SELECT CASE WHEN len(d) > 2 THEN d[2:len(d) - 1] ELSE [] END AS br FROM breaks),
strat AS (
  SELECT r.*, CAST(len(list_filter(i.br, lambda x: x < r.rating)) AS INTEGER) AS stratum
  FROM ratings r, inner_breaks i
)
SELECT user_id, movie_id, rating, ts, stratum FROM strat
