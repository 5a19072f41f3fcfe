-- Ordered effects fitted on {src} at penalty {lam}; NULL genres and years are keys.
{p}_src AS (
  SELECT *, CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS year
  FROM {src}
),
{p}_mu AS (SELECT avg(rating) AS mu, count(*) AS n FROM {p}_src),
{p}_movie AS (
  SELECT movie_id, (sum(rating) - count(*) * (SELECT mu FROM {p}_mu)) / (count(*) + {lam}) AS effect,
         count(*) AS n
  FROM {p}_src GROUP BY movie_id
),
{p}_user AS (
  SELECT s.user_id, sum(s.rating - (SELECT mu FROM {p}_mu) - m.effect) / (count(*) + {lam}) AS effect,
         count(*) AS n
  FROM {p}_src s JOIN {p}_movie m ON s.movie_id = m.movie_id
  GROUP BY s.user_id
),
{p}_genres AS (
  SELECT s.genres,
         sum(s.rating - (SELECT mu FROM {p}_mu) - m.effect - u.effect) / (count(*) + {lam}) AS effect,
         count(*) AS n
  FROM {p}_src s JOIN {p}_movie m ON s.movie_id = m.movie_id JOIN {p}_user u ON s.user_id = u.user_id
  GROUP BY s.genres
),
{p}_year AS (
  SELECT s.year,
         sum(s.rating - (SELECT mu FROM {p}_mu) - m.effect - u.effect - g.effect) / (count(*) + {lam}) AS effect,
         count(*) AS n
  FROM {p}_src s JOIN {p}_movie m ON s.movie_id = m.movie_id JOIN {p}_user u ON s.user_id = u.user_id
       JOIN {p}_genres g ON s.genres IS NOT DISTINCT FROM g.genres
  GROUP BY s.year
)
