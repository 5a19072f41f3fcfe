-- Test rows with the four shrunken training effects at penalty 5.
-- uses: splits
-- uses: effects train 5 e
t AS (SELECT *, CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS year FROM test)
SELECT t.user_id, t.movie_id, t.genres, t.year,
       m.effect AS b_i, u.effect AS b_u, g.effect AS b_g, y.effect AS b_y
FROM t LEFT JOIN e_movie m ON t.movie_id = m.movie_id
       LEFT JOIN e_user u ON t.user_id = u.user_id
       LEFT JOIN e_genres g ON t.genres IS NOT DISTINCT FROM g.genres
       LEFT JOIN e_year y ON t.year IS NOT DISTINCT FROM y.year
