-- Repeats, re-rated pairs, missing times, unknown movies and off-scale ratings.
WITH d AS (SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings),
pairs AS (SELECT user_id, movie_id, count(*) AS versions FROM d GROUP BY 1, 2)
SELECT (SELECT count(*) FROM ratings) AS n_rows,
       (SELECT count(*) FROM ratings) - (SELECT count(*) FROM d) AS n_repeat_rows,
       (SELECT count(*) FROM pairs WHERE versions >= 2) AS n_rerated_pairs,
       (SELECT count(*) FROM ratings WHERE ts IS NULL) AS n_null_ts,
       (SELECT count(*) FROM ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies)) AS n_unknown_movie,
       (SELECT count(*) FROM ratings
         WHERE NOT (rating >= 0.5 AND rating <= 5 AND rating * 2 = floor(rating * 2))) AS n_off_scale
