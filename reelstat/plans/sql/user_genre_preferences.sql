-- Shrunken mean residual of each user and single genre.
-- uses: splits
-- uses: effects dev 5 f
p AS (
  SELECT d.user_id, d.rating - (SELECT mu FROM f_mu) - m.effect - u.effect AS residual,
         unnest(list_distinct(string_split(d.genres, '|'))) AS genre
  FROM dev d JOIN f_movie m ON d.movie_id = m.movie_id JOIN f_user u ON d.user_id = u.user_id
)
SELECT user_id, genre, count(*) AS n, sum(residual) / (count(*) + 5) AS effect
FROM p WHERE genre <> '' GROUP BY user_id, genre
