-- Feed rows scored by the final model, missing effects counted as 0.
-- uses: splits
-- uses: effects dev 5 f
-- uses: feed
s AS (SELECT *, CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS year FROM feed_joined)
SELECT s.file_name, s.line_no, s.user_id, s.movie_id, s.rating,
       (SELECT mu FROM f_mu) + coalesce(m.effect, 0) + coalesce(u.effect, 0)
         + coalesce(g.effect, 0) + coalesce(y.effect, 0) AS prediction,
       CAST((m.effect IS NOT NULL)::INT + (u.effect IS NOT NULL)::INT
            + (g.effect IS NOT NULL)::INT + (y.effect IS NOT NULL)::INT AS INTEGER) AS hit_count
FROM s LEFT JOIN f_movie m ON s.movie_id = m.movie_id
       LEFT JOIN f_user u ON s.user_id = u.user_id
       LEFT JOIN f_genres g ON s.genres IS NOT DISTINCT FROM g.genres
       LEFT JOIN f_year y ON s.year IS NOT DISTINCT FROM y.year
