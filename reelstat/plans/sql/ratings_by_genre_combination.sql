-- Count, movies and mean rating per whole genres string.
-- uses: splits
SELECT genres, count(*) AS n, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating
FROM dev GROUP BY genres
