-- Catalogue lines split into at most three fields.
ml_cut AS (
  SELECT file_name, line_no, line, instr(line, '::') AS p1 FROM movie_lines
),
ml_rest AS (
  SELECT *, CASE WHEN p1 = 0 THEN line ELSE substr(line, 1, p1 - 1) END AS f1,
         CASE WHEN p1 = 0 THEN NULL ELSE substr(line, p1 + 2) END AS rest
  FROM ml_cut
),
ml_parsed AS (
  SELECT file_name, line_no, line,
         CASE WHEN regexp_full_match(trim(f1, ' ' || chr(9) || chr(13) || chr(10)), '[0-9]+')
              THEN TRY_CAST(trim(f1, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS movie_id,
         CASE WHEN rest IS NULL THEN ''
              WHEN instr(rest, '::') = 0 THEN rest
              ELSE substr(rest, 1, instr(rest, '::') - 1) END AS title,
         CASE WHEN rest IS NULL OR instr(rest, '::') = 0 THEN ''
              ELSE substr(rest, instr(rest, '::') + 2) END AS genres
  FROM ml_rest
)
