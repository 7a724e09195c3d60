WITH labelled AS (
  SELECT try_strptime(left(line, 19), '%Y-%m-%d %H:%M:%S')::DATE AS day,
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
    END AS navigation,
    CASE WHEN regexp_matches(line, '(https?://.*?)\s') THEN 'inDirect' ELSE 'direct' END AS referral
  FROM weblog_lines
)
SELECT day, report, label, count(*) AS num
FROM (UNPIVOT labelled ON search, navigation, referral INTO NAME report VALUE label)
GROUP BY day, report, label
