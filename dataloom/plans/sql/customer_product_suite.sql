-- The customer product suite over customer_data built for every valid day, as of 2024-03-15.
-- customer_data keeps one row per group of rows equal in all columns but the coordinates.
WITH c AS (
  SELECT *, CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN try_strptime(dt, '%Y-%m-%d')::DATE END AS ingest_date
  FROM raw_customers
), data AS (
  SELECT DISTINCT client_id, ssn, first_name, last_name, gender, street, city, state, zip, city_pop,
         job, dob, email, phonenum, profile, ingest_date
  FROM c WHERE ingest_date IS NOT NULL
), r AS (
  SELECT count(*) AS n,
         count(client_id) AS id_present,
         count(*) FILTER (WHERE regexp_matches(client_id, '[^ \t\r\n\f\v]')) AS id_text,
         count(*) FILTER (WHERE client_id IS NOT NULL AND NOT regexp_matches(client_id, '[^ \t\r\n\f\v]')) AS id_blank,
         count(*) FILTER (WHERE regexp_full_match(ssn, '[0-9]{3}-?[0-9]{2}-?[0-9]{4}')) AS ssn_ok,
         count(*) FILTER (WHERE NOT regexp_full_match(ssn, '[0-9]{3}-?[0-9]{2}-?[0-9]{4}')) AS ssn_bad,
         count(ssn) AS ssn_present,
         count(*) FILTER (WHERE ingest_date >= DATE '2024-03-14') AS fresh
  FROM data
), dup_id AS (
  SELECT coalesce(sum(k), 0) AS v FROM (SELECT count(*) AS k FROM data WHERE client_id IS NOT NULL
                                        GROUP BY client_id HAVING count(*) > 1)
), dup_ssn AS (
  SELECT coalesce(sum(k), 0) AS v FROM (SELECT count(*) AS k FROM data WHERE ssn IS NOT NULL
                                        GROUP BY ssn HAVING count(*) > 1)
), checks AS (
  SELECT 'VALID_CUSTOMER' AS binding_id, 'NOT_NULL' AS rule_id, 'client_id' AS column_id,
         'completeness' AS dimension, n AS rows_checked, id_present AS success_count,
         n - id_present AS failed_count, 0 AS null_count, CAST(NULL AS BIGINT) AS violation_count FROM r
  UNION ALL SELECT 'VALID_CUSTOMER', 'NOT_BLANK', 'client_id', 'completeness', n, id_text, id_blank, n - id_present, NULL FROM r
  UNION ALL SELECT 'VALID_CUSTOMER', 'NO_DUPLICATES_IN_COLUMN_GROUPS', 'client_id', 'duplication', n,
         NULL, NULL, NULL, dup_id.v FROM r, dup_id
  UNION ALL SELECT 'NO_DELAYED_INGESTION_DAY_LEVEL', 'NO_DELAYED_INGESTION_DAY_LEVEL', 'client_id',
         'timeliness', n, NULL, NULL, NULL, CASE WHEN fresh = 0 THEN 1 ELSE 0 END FROM r
  UNION ALL SELECT 'VALID_SSN', 'VALID_SSN', 'ssn', 'conformance', n, ssn_ok, ssn_bad, n - ssn_present, NULL FROM r
  UNION ALL SELECT 'VALID_SSN', 'NO_DUPLICATES_IN_COLUMN_GROUPS', 'ssn', 'duplication', n,
         NULL, NULL, NULL, dup_ssn.v FROM r, dup_ssn
)
SELECT binding_id, rule_id, column_id, dimension, CAST(rows_checked AS BIGINT) AS rows_checked,
       CAST(success_count AS BIGINT) AS success_count, CAST(failed_count AS BIGINT) AS failed_count,
       CAST(null_count AS BIGINT) AS null_count, CAST(violation_count AS BIGINT) AS violation_count,
       coalesce(violation_count = 0, failed_count = 0) AS passed
FROM checks
