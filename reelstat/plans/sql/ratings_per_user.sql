-- Ratings per user in the development set.
-- uses: splits
SELECT user_id, count(*) AS n FROM dev GROUP BY user_id
