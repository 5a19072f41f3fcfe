-- The final model as (kind, key, effect, n) rows.
-- uses: splits
-- uses: effects dev 5 f
SELECT 'mu' AS kind, CAST(NULL AS VARCHAR) AS key, mu AS effect, n FROM f_mu
UNION ALL SELECT 'movie', CAST(movie_id AS VARCHAR), effect, n FROM f_movie
UNION ALL SELECT 'user', CAST(user_id AS VARCHAR), effect, n FROM f_user
UNION ALL SELECT 'genres', genres, effect, n FROM f_genres
UNION ALL SELECT 'year', CAST(year AS VARCHAR), effect, n FROM f_year
