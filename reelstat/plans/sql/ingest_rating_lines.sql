-- Valid rating feed lines as typed rows.
-- uses: feed
SELECT file_name, line_no, user_id, movie_id, rating, ts FROM feed_valid
