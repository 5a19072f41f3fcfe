-- Invalid rating feed lines with the first failing reason.
-- uses: feed
SELECT file_name, line_no, line, reason FROM feed_parsed WHERE reason IS NOT NULL
