-- Distinct users and movies of the development set.
-- uses: splits
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies FROM dev
