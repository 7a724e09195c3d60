WITH x AS (
  SELECT line_id, line, nullif(regexp_extract(line, '(?:\d{1,3}\.){3}\d{1,3}', 0), '') AS ip FROM weblog_lines
)
SELECT line_id, ip,
  CASE WHEN ip IS NOT NULL THEN ((((string_split(ip, '.')[1]::BIGINT << 8) | string_split(ip, '.')[2]::BIGINT) << 8
        | string_split(ip, '.')[3]::BIGINT) << 8) | string_split(ip, '.')[4]::BIGINT END AS ip_num,
  nullif(regexp_extract(line, '(https?://.*?)\s', 1), '') AS url,
  nullif(regexp_extract(line, '\s(http://www\.bitforum\.example/thread.*?\.html)', 1), '') AS article,
  nullif(regexp_extract(line, 'fid=(\d+)', 1), '') AS board_id,
  CASE
    WHEN regexp_matches(line, '\shttp://www\.bitforum\.example/search\.php\?mod=blog\s') THEN 'blog'
    WHEN regexp_matches(line, '\shttp://www\.bitforum\.example/search\.php\?mod=forum\s') THEN 'forum'
  END AS search,
  CASE
    WHEN regexp_matches(line, '\shttp://www\.bitforum\.example/forum\.php\?mod=guide\s') THEN 'guide'
    WHEN regexp_matches(line, '\shttp://www\.bitforum\.example/home\.php\?mod=space&do=blog\s') THEN 'blog'
    WHEN regexp_matches(line, '\shttp://www\.bitforum\.example/forum\.php\?mod=collection\s') THEN 'collection'
    WHEN regexp_matches(line, '\shttp://www\.bitforum\.example/home\.php\s') THEN 'home'
    WHEN regexp_matches(line, '\shttp://www\.bitforum\.example/home\.php\?mod=space&do=share\s') THEN 'space'
  END AS nav,
  CASE WHEN regexp_matches(line, '(https?://.*?)\s') THEN 'inDirect' ELSE 'direct' END AS referral
FROM x
