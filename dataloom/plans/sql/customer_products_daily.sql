-- Rows per product partition after the customer job ran for every business day.
WITH c AS (SELECT * FROM raw_customers WHERE dt BETWEEN '2024-03-01' AND '2024-03-14'),
deduped AS (
  SELECT DISTINCT client_id, ssn, first_name, last_name, gender, street, city, state, zip, city_pop,
         job, dob, email, phonenum, profile, dt FROM c
), keyed AS (
  SELECT DISTINCT client_id, ssn, first_name, last_name, gender, street, city, state, zip, latitude,
         longitude, city_pop, job, dob, email, phonenum, profile, dt FROM c
)
SELECT 'customer_data' AS product, CAST(dt AS DATE) AS ingest_date, count(*) AS rows FROM deduped GROUP BY 2
UNION ALL SELECT 'customer_keysets', CAST(dt AS DATE), count(*) FROM keyed GROUP BY 2
UNION ALL SELECT 'tokenized_customer_data', CAST(dt AS DATE), count(*) FROM keyed GROUP BY 2
UNION ALL SELECT 'cc_customer_data', CAST(dt AS DATE), count(*) FROM raw_cards
          WHERE dt BETWEEN '2024-03-01' AND '2024-03-14' GROUP BY 2
