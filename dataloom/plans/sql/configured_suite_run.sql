-- A configured suite of four checks over the customer and authorization feeds.
WITH per_day AS (
  SELECT client_id IS NOT NULL AND dt IS NOT NULL AS filled, count(*) AS n FROM raw_customers GROUP BY client_id, dt
), per_event AS (
  SELECT event_ids IS NOT NULL AND trans_auth_code IS NOT NULL AS filled, count(*) AS n
  FROM raw_auths GROUP BY event_ids, trans_auth_code
), auths AS (
  SELECT trans_currency AS currency,
         CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(dt, '%Y-%m-%d')::DATE END AS d
  FROM raw_auths
), counts AS (
  SELECT 'ONE_ROW_PER_DAY' AS binding_id, 'NO_DUPLICATES_IN_COLUMN_GROUPS' AS rule_id, 'client_id' AS column_id,
         'duplication' AS dimension, sum(n) AS checked, NULL AS ok, NULL AS bad, NULL AS missing,
         coalesce(sum(n) FILTER (filled AND n > 1), 0) AS violations FROM per_day
  UNION ALL
  SELECT 'RESENT_EVENT', 'NO_DUPLICATES_IN_COLUMN_GROUPS', 'event_ids', 'duplication', sum(n), NULL, NULL, NULL,
         coalesce(sum(n) FILTER (filled AND n > 1), 0) FROM per_event
  UNION ALL
  SELECT 'FRESH', 'NO_DELAYED_INGESTION_DAY_LEVEL', 'dt', 'timeliness', count(*), NULL, NULL, NULL,
         CASE WHEN count(*) FILTER (d >= DATE '2024-03-12') = 0 THEN 1 ELSE 0 END FROM auths
  UNION ALL
  SELECT 'CURRENCY', 'VALID_CURRENCY_ID', 'trans_currency', 'integrity', count(*),
         count(*) FILTER (currency IN ('GBP', 'JPY', 'USD')), count(*) FILTER (currency NOT IN ('GBP', 'JPY', 'USD')),
         count(*) FILTER (currency IS NULL), NULL FROM auths WHERE d >= DATE '2024-03-08'
)
SELECT binding_id, rule_id, column_id, dimension, checked::BIGINT AS rows_checked, ok::BIGINT AS success_count,
       bad::BIGINT AS failed_count, missing::BIGINT AS null_count, violations::BIGINT AS violation_count,
       coalesce(violations, bad) = 0 AS passed
FROM counts
