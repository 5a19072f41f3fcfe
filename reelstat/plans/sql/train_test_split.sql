-- Development split 80/20 with cold test rows dropped.
-- uses: splits
SELECT user_id, movie_id, rating, ts, title, genres, split FROM tsplit
