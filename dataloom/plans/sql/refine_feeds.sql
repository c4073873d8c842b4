-- Refined rows per feed entity and ingest date (every feed row copied once).
WITH rows AS (
  SELECT 'customers_data' AS entity, dt FROM raw_customers
  UNION ALL SELECT 'cc_customers_data', dt FROM raw_cards
  UNION ALL SELECT 'merchants_data', dt FROM raw_merchants
  UNION ALL SELECT 'auth_data', dt FROM raw_auths
)
SELECT entity,
       CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(dt, '%Y-%m-%d')::DATE END AS ingest_date,
       count(*) AS rows
FROM rows GROUP BY 1, 2
