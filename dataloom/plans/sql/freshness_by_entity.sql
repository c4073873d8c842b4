-- Per raw feed: newest valid partition date, and whether a partition at most one day old exists.
WITH feeds AS (
  SELECT 'raw_customers' AS entity, dt FROM raw_customers
  UNION ALL SELECT 'raw_cards', dt FROM raw_cards
  UNION ALL SELECT 'raw_merchants', dt FROM raw_merchants
  UNION ALL SELECT 'raw_auths', dt FROM raw_auths
), dated AS (
  SELECT entity, CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      THEN try_strptime(dt, '%Y-%m-%d')::DATE END AS d
  FROM feeds
)
SELECT e.entity, max(d.d) AS newest_date,
       coalesce(count(*) FILTER (WHERE d.d >= DATE '2024-03-14'), 0) > 0 AS passed
FROM (VALUES ('raw_customers'), ('raw_cards'), ('raw_merchants'), ('raw_auths')) e(entity)
LEFT JOIN dated d ON d.entity = e.entity
GROUP BY e.entity
