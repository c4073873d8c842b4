-- Per run and table of the warehouse job for 2024-03-13, 2024-03-14 and 2024-03-14 again:
-- partitions, new partitions and rows.
WITH runs(run_no, day) AS (VALUES (1, DATE '2024-03-13'), (2, DATE '2024-03-14'), (3, DATE '2024-03-14')),
feeds AS (
  SELECT 'customers_data' AS table_name, dt FROM raw_customers
  UNION ALL SELECT 'cc_customers_data', dt FROM raw_cards
  UNION ALL SELECT 'merchants_data', dt FROM raw_merchants
  UNION ALL SELECT 'auth_data', dt FROM raw_auths
), feed_days AS (
  SELECT table_name, CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(dt, '%Y-%m-%d')::DATE END AS day,
         count(*) AS n
  FROM feeds GROUP BY ALL
), merchants AS (
  SELECT m.merchant_id, m.dt FROM raw_merchants m LEFT JOIN mcc_codes c ON m.mcc = c.mcc
), auths AS (
  SELECT a.cc_token, a.merchant_id, a.dt
  FROM raw_auths a
  LEFT JOIN card_read_types cr ON a.card_read_type = cr.code
  LEFT JOIN payment_methods pm ON a.payment_method = pm.pym_type_code
  LEFT JOIN trans_types tt ON a.trans_type = tt.trans_type
  LEFT JOIN swipe_codes sc ON a.swipe_type = sc.swipe_code
), deduped AS (
  SELECT DISTINCT client_id, ssn, first_name, last_name, gender, street, city, state, zip, city_pop, job, dob, email, phonenum,
         profile, dt FROM raw_customers
), keyed AS (
  SELECT DISTINCT client_id, ssn, first_name, last_name, gender, street, city, state, zip, latitude, longitude, city_pop, job, dob,
         email, phonenum, profile, dt FROM raw_customers
), transactions AS (
  -- A day's events meet the cards and merchants of the days run so far, 2024-03-13 and later.
  SELECT a.dt FROM auths a
  LEFT JOIN raw_cards c ON a.cc_token = c.token AND c.dt BETWEEN '2024-03-13' AND a.dt
  LEFT JOIN merchants m ON a.merchant_id = m.merchant_id AND m.dt BETWEEN '2024-03-13' AND a.dt
  WHERE a.dt IN ('2024-03-13', '2024-03-14')
), products AS (
  SELECT 'customer_data' AS table_name, dt FROM deduped
  UNION ALL SELECT 'customer_keysets', dt FROM keyed
  UNION ALL SELECT 'tokenized_customer_data', dt FROM keyed
  UNION ALL SELECT 'cc_customer_data', dt FROM raw_cards
  UNION ALL SELECT 'core_merchants', dt FROM merchants
  UNION ALL SELECT 'auth_table', dt FROM auths
  UNION ALL SELECT 'credit_card_transaction_data', dt FROM transactions
), stored AS (
  SELECT run_no, table_name, f.day, n FROM runs r JOIN feed_days f
    ON f.day <= r.day AND (table_name <> 'cc_customers_data' OR f.day > r.day - 365)
  UNION ALL
  SELECT run_no, table_name, dt::DATE, count(*) FROM runs r JOIN products p
    ON p.dt IN ('2024-03-13', '2024-03-14') AND p.dt <= CAST(r.day AS VARCHAR)
  GROUP BY ALL
), names AS (
  SELECT table_name FROM feeds UNION SELECT table_name FROM products
)
SELECT r.run_no, t.table_name, count(s.day) AS partitions, count(s.day) FILTER (WHERE b.day IS NULL) AS new_partitions,
       coalesce(sum(s.n), 0)::BIGINT AS rows
FROM runs r CROSS JOIN names t
LEFT JOIN stored s ON s.run_no = r.run_no AND s.table_name = t.table_name
LEFT JOIN stored b ON b.run_no = r.run_no - 1 AND b.table_name = s.table_name AND b.day = s.day
GROUP BY r.run_no, t.table_name
