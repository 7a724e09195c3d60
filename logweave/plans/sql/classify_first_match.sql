SELECT line_id, CASE
    WHEN regexp_matches(line, '\shttp://www\.bitforum\.example/forum\.php\?mod=guide\s') THEN 'guide'
    WHEN regexp_matches(line, '\shttp://www\.bitforum\.example/home\.php\?mod=space&do=blog\s') THEN 'blog'
    WHEN regexp_matches(line, '\shttp://www\.bitforum\.example/forum\.php\?mod=collection\s') THEN 'collection'
    WHEN regexp_matches(line, '\shttp://www\.bitforum\.example/home\.php\s') THEN 'home'
    WHEN regexp_matches(line, '\shttp://www\.bitforum\.example/home\.php\?mod=space&do=share\s') THEN 'space'
  END AS type
FROM weblog_lines
