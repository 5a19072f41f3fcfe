-- Joined ratings split 90/10 with cold validation rows returned to development.
-- uses: splits
SELECT user_id, movie_id, rating, ts, title, genres, split FROM vsplit
