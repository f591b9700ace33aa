-- Rejected raw lines per reason (same checks as the rejected-lines query).
WITH s AS (
  SELECT value, string_split(value, chr(1)) AS f FROM page_view_lines
), fields AS (
  SELECT coalesce(f[3], '') AS ts, coalesce(f[6], '') AS ds, coalesce(f[7], '') AS rev,
         rtrim(coalesce(f[8], ''), chr(3)) AS info, rtrim(coalesce(f[9], ''), chr(2)) AS links
  FROM s
), checks AS (
  SELECT
    NOT (ts = '' OR (regexp_full_match(ts, '\s*[+-]?[0-9]+\s*') AND try_cast(trim(ts) AS INTEGER) IS NOT NULL)) AS bad_ts,
    NOT (ds = '' OR (regexp_full_match(ds, '\s*[+-]?[0-9]+\s*') AND try_cast(trim(ds) AS INTEGER) IS NOT NULL)) AS bad_ds,
    NOT (rev = '' OR regexp_full_match(rev, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')) AS bad_rev,
    info <> '' AND list_bool_or(list_transform(string_split(info, chr(3)),
                                               lambda e: NOT contains(rtrim(e, chr(4)), chr(4)))) AS bad_info,
    links <> '' AND list_bool_or(list_transform(string_split(links, chr(2)),
        lambda m: m = '' OR (rtrim(m, chr(3)) <> '' AND list_bool_or(list_transform(
            string_split(rtrim(m, chr(3)), chr(3)), lambda e: NOT contains(rtrim(e, chr(4)), chr(4))))))) AS bad_links
  FROM fields
), reasons AS (
  SELECT CASE WHEN bad_ts THEN 'bad_timespent' WHEN bad_ds THEN 'bad_day_second'
              WHEN bad_rev THEN 'bad_revenue' WHEN bad_info THEN 'bad_page_info'
              WHEN bad_links THEN 'bad_page_links' END AS reason
  FROM checks
)
SELECT reason, CAST(count(*) AS BIGINT) AS lines FROM reasons WHERE reason IS NOT NULL GROUP BY reason
