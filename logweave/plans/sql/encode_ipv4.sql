WITH x AS (SELECT line_id, nullif(regexp_extract(line, '(?:\d{1,3}\.){3}\d{1,3}', 0), '') AS ip FROM weblog_lines)
SELECT line_id, ip, CASE WHEN ip IS NOT NULL THEN
      ((((string_split(ip, '.')[1]::BIGINT << 8) | string_split(ip, '.')[2]::BIGINT) << 8
        | string_split(ip, '.')[3]::BIGINT) << 8) | string_split(ip, '.')[4]::BIGINT END AS ip_num
FROM x
