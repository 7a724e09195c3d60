WITH split AS (
  SELECT line_no, line,
         list_transform(
           string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), chr(9)),
           lambda f: regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS fs
  FROM ip_range_lines
), typed AS (
  SELECT line_no, line, len(fs) AS n, fs[1] AS a, fs[2] AS b, fs[3] AS location,
         regexp_full_match(coalesce(fs[1], ''), '\d{1,3}(\.\d{1,3}){3}')
           AND regexp_full_match(coalesce(fs[2], ''), '\d{1,3}(\.\d{1,3}){3}') AS addr_ok
  FROM split
), nums AS (
  SELECT *,
    CASE WHEN addr_ok THEN
      ((((string_split(a, '.')[1]::BIGINT << 8) | string_split(a, '.')[2]::BIGINT) << 8
        | string_split(a, '.')[3]::BIGINT) << 8) | string_split(a, '.')[4]::BIGINT END AS start_num,
    CASE WHEN addr_ok THEN
      ((((string_split(b, '.')[1]::BIGINT << 8) | string_split(b, '.')[2]::BIGINT) << 8
        | string_split(b, '.')[3]::BIGINT) << 8) | string_split(b, '.')[4]::BIGINT END AS end_num
  FROM typed
), first_reason AS (
  SELECT *, CASE
      WHEN n < 3 THEN 'too_few_fields'
      WHEN NOT addr_ok THEN 'bad_address'
      WHEN location = '' THEN 'no_location'
      WHEN start_num > end_num THEN 'inverted'
    END AS reason
  FROM nums
), dedup AS (
  SELECT *, row_number() OVER (PARTITION BY start_num, end_num, location ORDER BY line_no) AS copy_no
  FROM first_reason WHERE reason IS NULL
), overlapping AS (
  SELECT d.line_no FROM dedup d
  WHERE d.copy_no = 1 AND EXISTS (
    SELECT 1 FROM dedup o
    WHERE o.copy_no = 1 AND o.line_no <> d.line_no AND o.start_num <= d.end_num AND d.start_num <= o.end_num)
)
SELECT line_no, line, reason FROM first_reason WHERE reason IS NOT NULL
UNION ALL
SELECT line_no, line, 'duplicate' FROM dedup WHERE copy_no > 1
UNION ALL
SELECT line_no, line, 'overlap' FROM dedup WHERE line_no IN (SELECT line_no FROM overlapping)
