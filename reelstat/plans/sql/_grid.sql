-- Ordered effects fitted on {src} for every penalty of the grid 0, 0.25, ..., 10.
{p}_lams AS (SELECT i / 4.0 AS lam FROM range(0, 41) t(i)),
{p}_src AS (
  SELECT *, CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS year
  FROM {src}
),
{p}_mu AS (SELECT avg(rating) AS mu FROM {p}_src),
{p}_movie AS (
  SELECT l.lam, s.movie_id,
         (sum(s.rating) - count(*) * (SELECT mu FROM {p}_mu)) / (count(*) + l.lam) AS effect
  FROM {p}_src s, {p}_lams l GROUP BY l.lam, s.movie_id
),
{p}_user AS (
  SELECT m.lam, s.user_id, sum(s.rating - (SELECT mu FROM {p}_mu) - m.effect) / (count(*) + m.lam) AS effect
  FROM {p}_src s JOIN {p}_movie m ON s.movie_id = m.movie_id
  GROUP BY m.lam, s.user_id
),
{p}_genres AS (
  SELECT m.lam, s.genres,
         sum(s.rating - (SELECT mu FROM {p}_mu) - m.effect - u.effect) / (count(*) + m.lam) AS effect
  FROM {p}_src s JOIN {p}_movie m ON s.movie_id = m.movie_id
       JOIN {p}_user u ON s.user_id = u.user_id AND u.lam = m.lam
  GROUP BY m.lam, s.genres
),
{p}_year AS (
  SELECT m.lam, s.year,
         sum(s.rating - (SELECT mu FROM {p}_mu) - m.effect - u.effect - g.effect) / (count(*) + m.lam) AS effect
  FROM {p}_src s JOIN {p}_movie m ON s.movie_id = m.movie_id
       JOIN {p}_user u ON s.user_id = u.user_id AND u.lam = m.lam
       JOIN {p}_genres g ON s.genres IS NOT DISTINCT FROM g.genres AND g.lam = m.lam
  GROUP BY m.lam, s.year
)
