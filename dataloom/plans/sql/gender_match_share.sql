-- Per feed day, the share of customer rows whose gender is exactly M or F.
SELECT dt, count(*) AS rows,
       count(*) FILTER (WHERE gender IN ('M', 'F')) AS matched,
       CAST(count(*) FILTER (WHERE gender IN ('M', 'F')) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS share
FROM raw_customers GROUP BY dt
