-- Development/validation and training/test sets, written in DuckDB SQL.
-- Views expected: ratings, movies. Each stratified split ranks every stratum
-- with one window, the plain definition of the bucketed split used on Spark.
WITH joined AS (
  SELECT r.user_id, r.movie_id, r.rating, r.ts, m.title, m.genres
  FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id
),
breaks1 AS (
  SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS d FROM joined
),
inner1 AS (SELECT CASE WHEN len(d) > 2 THEN d[2:len(d) - 1] ELSE [] END AS br FROM breaks1),
strat1 AS (
  SELECT j.*, CAST(len(list_filter(i.br, lambda x: x < j.rating)) AS INTEGER) AS stratum
  FROM joined j, inner1 i
),
ranked1 AS (
  SELECT s.*,
         row_number() OVER (PARTITION BY stratum
                            ORDER BY md5(concat_ws(':', '1:validation', user_id, movie_id)),
                                     user_id, movie_id, ts NULLS FIRST, rating) AS rn,
         count(*) OVER (PARTITION BY stratum) AS cnt
  FROM strat1 s
),
marked1 AS (
  SELECT user_id, movie_id, rating, ts, title, genres,
         rn <= (cnt * 10 + 99) // 100 AS is_holdout
  FROM ranked1
),
kept_users1 AS (SELECT DISTINCT user_id FROM marked1 WHERE NOT is_holdout),
kept_movies1 AS (SELECT DISTINCT movie_id FROM marked1 WHERE NOT is_holdout),
vsplit AS (
  SELECT user_id, movie_id, rating, ts, title, genres,
         CASE WHEN is_holdout
                   AND user_id IN (SELECT user_id FROM kept_users1)
                   AND movie_id IN (SELECT movie_id FROM kept_movies1)
              THEN 'validation' ELSE 'dev' END AS split
  FROM marked1
),
dev AS (SELECT user_id, movie_id, rating, ts, title, genres FROM vsplit WHERE split = 'dev'),
validation AS (SELECT user_id, movie_id, rating, ts, title, genres FROM vsplit WHERE split = 'validation'),
breaks2 AS (
  SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS d FROM dev
),
inner2 AS (SELECT CASE WHEN len(d) > 2 THEN d[2:len(d) - 1] ELSE [] END AS br FROM breaks2),
strat2 AS (
  SELECT j.*, CAST(len(list_filter(i.br, lambda x: x < j.rating)) AS INTEGER) AS stratum
  FROM dev j, inner2 i
),
ranked2 AS (
  SELECT s.*,
         row_number() OVER (PARTITION BY stratum
                            ORDER BY md5(concat_ws(':', '1:test', user_id, movie_id)),
                                     user_id, movie_id, ts NULLS FIRST, rating) AS rn,
         count(*) OVER (PARTITION BY stratum) AS cnt
  FROM strat2 s
),
marked2 AS (
  SELECT user_id, movie_id, rating, ts, title, genres,
         rn <= (cnt * 20 + 99) // 100 AS is_holdout
  FROM ranked2
),
kept_users2 AS (SELECT DISTINCT user_id FROM marked2 WHERE NOT is_holdout),
kept_movies2 AS (SELECT DISTINCT movie_id FROM marked2 WHERE NOT is_holdout),
tsplit AS (
  SELECT user_id, movie_id, rating, ts, title, genres,
         CASE WHEN is_holdout THEN 'test' ELSE 'train' END AS split
  FROM marked2
  WHERE NOT is_holdout
     OR (user_id IN (SELECT user_id FROM kept_users2)
         AND movie_id IN (SELECT movie_id FROM kept_movies2))
),
train AS (SELECT user_id, movie_id, rating, ts, title, genres FROM tsplit WHERE split = 'train'),
test AS (SELECT user_id, movie_id, rating, ts, title, genres FROM tsplit WHERE split = 'test'),
train_mu AS (SELECT avg(rating) AS mu, count(*) AS n FROM train),
dev_mu AS (SELECT avg(rating) AS mu, count(*) AS n FROM dev)
