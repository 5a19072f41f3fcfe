-- Mean rating and count of training users with at least 100 ratings.
-- uses: splits
SELECT user_id, avg(rating) AS mean, count(*) AS n FROM train GROUP BY user_id HAVING count(*) >= 100
