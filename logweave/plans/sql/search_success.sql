WITH fields AS (
  SELECT line_id, file_name, line, string_split(line, ' ') AS f FROM front_log_lines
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
), neighbours AS (
  SELECT client_ip, event_time, line_id, uri_stem, lag(event_time) OVER w AS before
  FROM parsed WHERE client_ip IS NOT NULL WINDOW w AS (PARTITION BY client_ip ORDER BY event_time, line_id)
), numbered AS (
  SELECT *, count(*) FILTER (WHERE before IS NULL OR event_time - before > INTERVAL 30 MINUTE) OVER w AS visit,
         row_number() OVER w AS place
  FROM neighbours WINDOW w AS (PARTITION BY client_ip ORDER BY event_time, line_id)
), visits AS (
  SELECT min(event_time)::DATE AS day, min(place) FILTER (WHERE uri_stem = '/search.php') AS search,
         max(place) FILTER (WHERE regexp_matches(uri_stem, '^/thread-\d+-\d+-\d+\.html$')) AS thread,
         max(place) AS last,
         max(place) FILTER (WHERE uri_stem = '/search.php') AS last_search
  FROM numbered GROUP BY client_ip, visit
)
SELECT day, count(*) AS visits, count(search) AS searching, count(*) FILTER (WHERE thread > search) AS found,
       count(*) FILTER (WHERE last_search = last) AS gave_up
FROM visits GROUP BY day
