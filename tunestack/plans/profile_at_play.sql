SELECT p.csv_file, p.line_no, p.user_id, make_timestamp(p.at) AS played_at, v.first_name, v.last_name, v.gender, v.level, v.valid_from
FROM (
  SELECT csv_file, line_no, TRY_CAST(regexp_extract(trim(userId), '^([+-]?[0-9]+)([.]0*)?$', 1) AS BIGINT) AS user_id,
         TRY_CAST(regexp_extract(trim(ts), '^([+-]?[0-9]+)([.]0*)?$', 1) AS BIGINT) * 1000 AS at
  FROM event_csv WHERE page = 'NextSong'
) p
LEFT JOIN {{user_versions_job}} v
  ON v.user_id = p.user_id AND v.valid_from <= make_timestamp(p.at) AND (v.valid_to IS NULL OR v.valid_to > make_timestamp(p.at))
WHERE p.user_id IS NOT NULL AND p.at IS NOT NULL
