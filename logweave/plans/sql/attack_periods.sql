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
), placed AS (
  SELECT client_ip, event_time, line_id, uri_stem, row_number() OVER (PARTITION BY client_ip ORDER BY event_time, line_id) AS place
  FROM parsed WHERE client_ip IS NOT NULL
), bursts AS (  -- ten lines in a row within ten minutes
  SELECT a.client_ip, a.place AS first, b.place AS last
  FROM placed a JOIN placed b ON a.client_ip = b.client_ip AND b.place = a.place + 9
  WHERE b.event_time - a.event_time <= INTERVAL 600 SECOND
), numbered AS (  -- bursts that share a line follow each other by less than ten places
  SELECT *, count(*) FILTER (WHERE fresh) OVER (PARTITION BY client_ip ORDER BY first) AS attack
  FROM (SELECT *, coalesce(first > lag(last) OVER (PARTITION BY client_ip ORDER BY first), true) AS fresh FROM bursts)
), attacks AS (
  SELECT client_ip, attack, min(first) AS first, max(last) AS last FROM numbered GROUP BY client_ip, attack
)
SELECT a.client_ip, min(event_time) AS started, max(event_time) AS ended, count(*) AS lines, count(DISTINCT uri_stem) AS pages
FROM attacks a JOIN placed p ON a.client_ip = p.client_ip AND p.place BETWEEN a.first AND a.last
GROUP BY a.client_ip, attack
