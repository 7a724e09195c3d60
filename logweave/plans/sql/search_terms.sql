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
), urls AS (
  SELECT client_ip, regexp_extract(referrer, '^[^#]*') AS url FROM parsed
), raw_terms AS (
  SELECT client_ip, translate(regexp_extract(url, '://([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
    list_filter(string_split(url[strpos(url, '?') + 1:], '&'), lambda p: regexp_matches(p, '^(q|wd|kw)='))[1] AS part
  FROM urls WHERE contains(url, '://') AND contains(url, '?')
), bytes AS (
  -- two hex digits a byte: codes as they stand, other characters by their UTF-8 bytes
  SELECT client_ip, host, list_transform(
    regexp_extract_all(replace(part[strpos(part, '=') + 1:], '+', ' '), '(?s)%[0-9A-Fa-f]{2}|[^%]'),
    lambda c: CASE WHEN starts_with(c, '%') THEN c[2:] ELSE hex(c) END) AS codes
  FROM raw_terms
  WHERE part IS NOT NULL AND NOT contains(regexp_replace(part, '%[0-9A-Fa-f]{2}', '', 'g'), '%')
), terms AS (
  SELECT client_ip, host, trim(regexp_replace(lower(TRY(decode(unhex(array_to_string(codes, ''))))), '[\x00-\x20]+', ' ', 'g')) AS term
  FROM bytes
)
SELECT host, term, count(*) AS num, count(DISTINCT client_ip) AS visitors
FROM terms WHERE term <> '' GROUP BY host, term
