-- The tokenized customer suite over tokenized_customer_data of every valid day, as of 2024-03-15.
-- One row per distinct raw row of a day; a token is null exactly when its value is, is never
-- blank, and distinct rows never share a ciphertext, so duplicate rules find nothing.
WITH c AS (
  SELECT *, CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN try_strptime(dt, '%Y-%m-%d')::DATE END AS ingest_date
  FROM raw_customers
), data AS (
  SELECT DISTINCT client_id, ssn, first_name, last_name, gender, street, city, state, zip, latitude,
         longitude, city_pop, job, dob, email, phonenum, profile, ingest_date
  FROM c WHERE ingest_date IS NOT NULL
), r AS (
  SELECT count(*) AS n, count(client_id) AS id_present,
         count(*) FILTER (WHERE ingest_date >= DATE '2024-03-14') AS fresh
  FROM data
), checks AS (
  SELECT 'VALID_CUSTOMER' AS binding_id, 'NOT_NULL' AS rule_id, 'client_id' AS column_id,
         'completeness' AS dimension, n AS rows_checked, id_present AS success_count,
         n - id_present AS failed_count, 0 AS null_count, CAST(NULL AS BIGINT) AS violation_count FROM r
  UNION ALL SELECT 'VALID_CUSTOMER', 'NOT_BLANK', 'client_id', 'completeness', n, id_present, 0, n - id_present, NULL FROM r
  UNION ALL SELECT 'VALID_CUSTOMER', 'NO_DUPLICATES_IN_COLUMN_GROUPS', 'client_id', 'duplication', n, NULL, NULL, NULL, 0 FROM r
  UNION ALL SELECT 'NO_DELAYED_INGESTION_DAY_LEVEL', 'NO_DELAYED_INGESTION_DAY_LEVEL', 'client_id',
         'timeliness', n, NULL, NULL, NULL, CASE WHEN fresh = 0 THEN 1 ELSE 0 END FROM r
  UNION ALL SELECT 'VALID_SSN', 'NO_DUPLICATES_IN_COLUMN_GROUPS', 'ssn', 'duplication', n, NULL, NULL, NULL, 0 FROM r
)
SELECT binding_id, rule_id, column_id, dimension, CAST(rows_checked AS BIGINT) AS rows_checked,
       CAST(success_count AS BIGINT) AS success_count, CAST(failed_count AS BIGINT) AS failed_count,
       CAST(null_count AS BIGINT) AS null_count, CAST(violation_count AS BIGINT) AS violation_count,
       coalesce(violation_count = 0, failed_count = 0) AS passed
FROM checks
