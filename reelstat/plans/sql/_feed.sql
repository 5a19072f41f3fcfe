-- Rating feed lines parsed and validated; reason is NULL for a valid line.
feed_split AS (
  SELECT file_name, line_no, line,
         trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS t
  FROM rating_lines
),
feed_fields AS (
  SELECT *, string_split(t, '::') AS parts FROM feed_split
),
feed_checked AS (
  SELECT *,
         trim(parts[1], ' ' || chr(9)) AS u_txt, trim(parts[2], ' ' || chr(9)) AS m_txt,
         trim(parts[3], ' ' || chr(9)) AS r_txt, trim(parts[4], ' ' || chr(9)) AS ts_txt
  FROM feed_fields
),
feed_parsed AS (
  SELECT file_name, line_no, line, u_txt, m_txt, r_txt, ts_txt,
         CASE
           WHEN length(t) = 0 THEN 'blank'
           WHEN len(parts) <> 4 THEN 'fields'
           WHEN NOT (regexp_full_match(u_txt, '[0-9]+') AND TRY_CAST(u_txt AS BIGINT) IS NOT NULL
                     AND regexp_full_match(m_txt, '[0-9]+') AND TRY_CAST(m_txt AS BIGINT) IS NOT NULL) THEN 'id'
           WHEN NOT (regexp_full_match(r_txt, '[0-9]+(\.[0-9]+)?')
                     AND regexp_full_match(r_txt, '[0-9]+(\.(0+|50*))?')
                     AND TRY_CAST(r_txt AS DOUBLE) BETWEEN 0.5 AND 5.0) THEN 'rating'
           WHEN NOT (regexp_full_match(ts_txt, '[0-9]+') AND TRY_CAST(ts_txt AS BIGINT) IS NOT NULL
                     AND TRY_CAST(ts_txt AS BIGINT) <= 4102444799) THEN 'ts'
         END AS reason
  FROM feed_checked
),
feed_valid AS (
  SELECT file_name, line_no, CAST(u_txt AS BIGINT) AS user_id, CAST(m_txt AS BIGINT) AS movie_id,
         CAST(r_txt AS DOUBLE) AS rating, CAST(ts_txt AS BIGINT) AS ts
  FROM feed_parsed WHERE reason IS NULL
),
feed_joined AS (
  SELECT f.file_name, f.line_no, f.user_id, f.movie_id, f.rating, f.ts, m.title, m.genres
  FROM feed_valid f LEFT JOIN movies m ON f.movie_id = m.movie_id
)
