-- user effects fitted on training at penalty 5.
-- uses: splits
-- uses: effects train 5 e
SELECT user_id, effect, n FROM e_user
