-- Brute force: every user against every candidate movie, top ten unrated.
-- uses: splits
-- uses: effects dev 5 f
mg AS (SELECT DISTINCT movie_id, genres FROM dev),
cand AS (
  SELECT m.movie_id, m.effect + coalesce(g.effect, 0) AS score
  FROM f_movie m LEFT JOIN mg ON m.movie_id = mg.movie_id
       LEFT JOIN f_genres g ON mg.genres IS NOT DISTINCT FROM g.genres
),
yy AS (SELECT effect FROM f_year WHERE year = (SELECT max(year) FROM f_year)),
rated AS (SELECT DISTINCT user_id, movie_id FROM dev),
p AS (
  SELECT u.user_id, c.movie_id,
         (SELECT mu FROM f_mu) + u.effect + (SELECT effect FROM yy) + c.score AS prediction
  FROM f_user u CROSS JOIN cand c
  WHERE NOT EXISTS (SELECT 1 FROM rated r WHERE r.user_id = u.user_id AND r.movie_id = c.movie_id)
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 9) DESC, movie_id) AS rank
  FROM p
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, prediction FROM r WHERE rank <= 10
