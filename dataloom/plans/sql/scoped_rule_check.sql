-- NOT_NULL on the end time under three row filters.
WITH a AS (
  SELECT trans_end_ts, event,
         CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(dt, '%Y-%m-%d')::DATE END AS d
  FROM raw_auths
), scoped AS (
  SELECT 'NONE' AS row_filter_id, trans_end_ts FROM a
  UNION ALL SELECT 'EVENT_CONTAINS_AUTH', trans_end_ts FROM a WHERE contains(event, 'AUTH')
  UNION ALL SELECT 'LAST_WEEK', trans_end_ts FROM a WHERE d >= DATE '2024-03-08'
)
SELECT f.row_filter_id, count(s.row_filter_id) AS rows_checked,
       count(s.trans_end_ts) AS success_count,
       count(s.row_filter_id) - count(s.trans_end_ts) AS failed_count,
       count(s.row_filter_id) - count(s.trans_end_ts) = 0 AS passed
FROM (VALUES ('NONE'), ('EVENT_CONTAINS_AUTH'), ('LAST_WEEK')) f(row_filter_id)
LEFT JOIN scoped s ON s.row_filter_id = f.row_filter_id
GROUP BY f.row_filter_id
