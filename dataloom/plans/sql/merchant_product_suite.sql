-- The merchant product suite over core_merchants built for every valid day, as of 2024-03-15.
WITH m AS (
  SELECT *, CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN try_strptime(dt, '%Y-%m-%d')::DATE END AS d
  FROM raw_merchants
), data AS (
  SELECT m.merchant_id, m.email, m.city, m.state, m.zip, m.mcc, m.d
  FROM m LEFT JOIN mcc_codes c ON m.mcc = c.mcc
  WHERE m.d IS NOT NULL
), codes AS (SELECT DISTINCT mcc FROM mcc_codes WHERE mcc IS NOT NULL),
r AS (
  SELECT count(*) AS n,
         count(merchant_id) AS id_present,
         count(*) FILTER (WHERE regexp_matches(merchant_id, '[^ \t\r\n\f\v]')) AS id_text,
         count(*) FILTER (WHERE merchant_id IS NOT NULL AND NOT regexp_matches(merchant_id, '[^ \t\r\n\f\v]')) AS id_blank,
         count(*) FILTER (WHERE d >= DATE '2024-03-14') AS fresh,
         count(*) FILTER (WHERE regexp_full_match(email, '[^@]+@[^@]+')) AS email_ok,
         count(*) FILTER (WHERE NOT regexp_full_match(email, '[^@]+@[^@]+')) AS email_bad,
         count(email) AS email_present,
         count(city) AS city_present,
         count(*) FILTER (WHERE regexp_matches(city, '[^ \t\r\n\f\v]')) AS city_text,
         count(*) FILTER (WHERE city IS NOT NULL AND NOT regexp_matches(city, '[^ \t\r\n\f\v]')) AS city_blank,
         count(state) AS state_present,
         count(*) FILTER (WHERE regexp_matches(state, '[^ \t\r\n\f\v]')) AS state_text,
         count(*) FILTER (WHERE state IS NOT NULL AND NOT regexp_matches(state, '[^ \t\r\n\f\v]')) AS state_blank,
         count(zip) AS zip_present,
         count(*) FILTER (WHERE regexp_matches(zip, '[^ \t\r\n\f\v]')) AS zip_text,
         count(*) FILTER (WHERE zip IS NOT NULL AND NOT regexp_matches(zip, '[^ \t\r\n\f\v]')) AS zip_blank,
         count(*) FILTER (WHERE mcc IN (SELECT mcc FROM codes)) AS mcc_ok,
         count(*) FILTER (WHERE mcc IS NOT NULL AND mcc NOT IN (SELECT mcc FROM codes)) AS mcc_bad,
         count(mcc) AS mcc_present
  FROM data
), dup_id AS (
  SELECT coalesce(sum(c), 0) AS v FROM (SELECT count(*) AS c FROM data WHERE merchant_id IS NOT NULL
                                        GROUP BY merchant_id HAVING count(*) > 1)
), checks AS (
  SELECT 'VALID_MERCHANT' AS binding_id, 'NOT_NULL' AS rule_id, 'merchant_id' AS column_id,
         'completeness' AS dimension, n AS rows_checked, id_present AS success_count,
         n - id_present AS failed_count, 0 AS null_count, CAST(NULL AS BIGINT) AS violation_count FROM r
  UNION ALL SELECT 'VALID_MERCHANT', 'NOT_BLANK', 'merchant_id', 'completeness', n, id_text, id_blank, n - id_present, NULL FROM r
  UNION ALL SELECT 'VALID_MERCHANT', 'NO_DUPLICATES_IN_COLUMN_GROUPS', 'merchant_id', 'duplication', n,
         NULL, NULL, NULL, dup_id.v FROM r, dup_id
  UNION ALL SELECT 'NO_DELAYED_INGESTION_DAY_LEVEL', 'NO_DELAYED_INGESTION_DAY_LEVEL', 'merchant_id',
         'timeliness', n, NULL, NULL, NULL, CASE WHEN fresh = 0 THEN 1 ELSE 0 END FROM r
  UNION ALL SELECT 'VALID_EMAIL', 'VALID_EMAIL', 'email', 'conformance', n, email_ok, email_bad, n - email_present, NULL FROM r
  UNION ALL SELECT 'VALID_CITY', 'NOT_NULL', 'city', 'completeness', n, city_present, n - city_present, 0, NULL FROM r
  UNION ALL SELECT 'VALID_CITY', 'NOT_BLANK', 'city', 'completeness', n, city_text, city_blank, n - city_present, NULL FROM r
  UNION ALL SELECT 'VALID_STATE', 'NOT_NULL', 'state', 'completeness', n, state_present, n - state_present, 0, NULL FROM r
  UNION ALL SELECT 'VALID_STATE', 'NOT_BLANK', 'state', 'completeness', n, state_text, state_blank, n - state_present, NULL FROM r
  UNION ALL SELECT 'VALID_ZIP', 'NOT_NULL', 'zip', 'completeness', n, zip_present, n - zip_present, 0, NULL FROM r
  UNION ALL SELECT 'VALID_ZIP', 'NOT_BLANK', 'zip', 'completeness', n, zip_text, zip_blank, n - zip_present, NULL FROM r
  UNION ALL SELECT 'T4_REFERENTIAL_INTEGRITY_VIOLATION_IN_OPERATOR_SHOULD_FAIL',
         'NO_REFERENTIAL_INTEGRITY_VIOLATION_IN_OPERATOR', 'mcc', 'integrity', n, mcc_ok, mcc_bad,
         n - mcc_present, NULL FROM r
)
SELECT binding_id, rule_id, column_id, dimension, CAST(rows_checked AS BIGINT) AS rows_checked,
       CAST(success_count AS BIGINT) AS success_count, CAST(failed_count AS BIGINT) AS failed_count,
       CAST(null_count AS BIGINT) AS null_count, CAST(violation_count AS BIGINT) AS violation_count,
       coalesce(violation_count = 0, failed_count = 0) AS passed
FROM checks
