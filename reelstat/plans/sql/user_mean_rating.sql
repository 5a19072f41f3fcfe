-- Raw user means, kept only when the training set has at least 100 users.
-- uses: splits
means AS (SELECT user_id, avg(rating) AS mean FROM train GROUP BY user_id)
SELECT user_id, mean FROM means WHERE (SELECT count(*) FROM means) >= 100
