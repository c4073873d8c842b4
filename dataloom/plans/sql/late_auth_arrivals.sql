-- Per arrival day: rows, late rows, the longest delay in days and early rows.
WITH d AS (
  SELECT dt,
         CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(dt, '%Y-%m-%d')::DATE END AS arrival,
         DATE '1970-01-01' + CAST(floor(trans_start_ts / 86400) AS INTEGER) AS event_day
  FROM raw_auths
)
SELECT dt, count(*) AS rows,
       count(*) FILTER (WHERE arrival > event_day) AS late_rows,
       CAST(coalesce(max(CASE WHEN arrival > event_day THEN arrival - event_day END), 0) AS BIGINT)
         AS max_delay_days,
       count(*) FILTER (WHERE event_day > arrival) AS early_rows
FROM d
WHERE arrival IS NOT NULL AND event_day IS NOT NULL
GROUP BY dt
