WITH fields AS (
  SELECT line, string_split(line, ' ') AS f FROM front_log_lines
), parsed AS (
  SELECT nullif(f[4], '-') AS uri_stem, nullif(f[5], '-') AS client_ip
  FROM fields
  WHERE NOT starts_with(line, '#') AND len(f) = 12 AND try_strptime(f[1] || ' ' || f[2], '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND regexp_full_match(f[9], '\d+') AND TRY_CAST(f[9] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[10], '\d+') AND TRY_CAST(f[10] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[11], '\d+') AND TRY_CAST(f[11] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[12], '\d+') AND TRY_CAST(f[12] AS BIGINT) IS NOT NULL
), reads AS (
  SELECT DISTINCT client_ip, TRY_CAST(regexp_extract(uri_stem, '^/thread-(\d+)-\d+-\d+\.html$', 1) AS BIGINT) AS thread_id
  FROM parsed WHERE client_ip IS NOT NULL
), readers AS (
  SELECT thread_id, count(*) AS n FROM reads GROUP BY thread_id
), pairs AS (
  SELECT a.thread_id, b.thread_id AS related_id, count(*) AS common
  FROM reads a JOIN reads b ON a.client_ip = b.client_ip AND a.thread_id <> b.thread_id GROUP BY ALL
), placed AS (
  SELECT p.thread_id, p.related_id, p.common,
         row_number() OVER (PARTITION BY p.thread_id ORDER BY p.common DESC, r.n, p.related_id)::INTEGER AS place
  FROM pairs p JOIN readers r ON p.related_id = r.thread_id
)
SELECT thread_id, related_id, common, place FROM placed WHERE place <= 10
