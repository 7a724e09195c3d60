WITH fields AS (
  SELECT line_id, file_name, line, string_split(line, ' ') AS f FROM weblog_lines
), typed_fields AS (
  SELECT line_id, file_name, line, f,
    try_strptime(f[1] || ' ' || f[2], '%Y-%m-%d %H:%M:%S') AS event_time,
    CASE WHEN regexp_full_match(f[9], '\d+') THEN TRY_CAST(f[9] AS INTEGER) END AS status,
    CASE WHEN regexp_full_match(f[10], '\d+') THEN TRY_CAST(f[10] AS BIGINT) END AS sc_bytes,
    CASE WHEN regexp_full_match(f[11], '\d+') THEN TRY_CAST(f[11] AS BIGINT) END AS cs_bytes,
    CASE WHEN regexp_full_match(f[12], '\d+') THEN TRY_CAST(f[12] AS BIGINT) END AS time_taken
  FROM fields
), parsed AS (
  SELECT line_id, file_name, event_time,
    nullif(f[3], '-') AS method, nullif(f[4], '-') AS uri_stem, nullif(f[5], '-') AS client_ip,
    replace(nullif(f[6], '-'), '+', ' ') AS user_agent, nullif(f[7], '-') AS referrer,
    nullif(f[8], '-') AS host, status, sc_bytes, cs_bytes, time_taken
  FROM typed_fields
  WHERE NOT starts_with(line, '#') AND len(f) = 12 AND event_time IS NOT NULL
    AND status IS NOT NULL AND sc_bytes IS NOT NULL AND cs_bytes IS NOT NULL AND time_taken IS NOT NULL
)
SELECT client_ip, count(*) AS lines, sum(sc_bytes) AS sc_bytes, sum(cs_bytes) AS cs_bytes
FROM parsed GROUP BY client_ip
