-- The authorization product suite over auth_table built for every valid day, as of 2024-03-15.
-- The card-token binding's duplicate rule tests merchant_id for repeats.
WITH a AS (
  SELECT *, CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN try_strptime(dt, '%Y-%m-%d')::DATE END AS d
  FROM raw_auths
), data AS (
  SELECT a.cc_token, a.merchant_id, a.event_ids, a.d
  FROM a
  LEFT JOIN card_read_types cr ON a.card_read_type = cr.code
  LEFT JOIN payment_methods pm ON a.payment_method = pm.pym_type_code
  LEFT JOIN trans_types tt ON a.trans_type = tt.trans_type
  LEFT JOIN swipe_codes sc ON a.swipe_type = sc.swipe_code
  WHERE a.d IS NOT NULL
), r AS (
  SELECT count(*) AS n,
         count(cc_token) AS tok_present,
         count(*) FILTER (WHERE regexp_matches(cc_token, '[^ \t\r\n\f\v]')) AS tok_text,
         count(*) FILTER (WHERE cc_token IS NOT NULL AND NOT regexp_matches(cc_token, '[^ \t\r\n\f\v]')) AS tok_blank,
         count(merchant_id) AS mid_present,
         count(*) FILTER (WHERE regexp_matches(merchant_id, '[^ \t\r\n\f\v]')) AS mid_text,
         count(*) FILTER (WHERE merchant_id IS NOT NULL AND NOT regexp_matches(merchant_id, '[^ \t\r\n\f\v]')) AS mid_blank,
         count(*) FILTER (WHERE d >= DATE '2024-03-14') AS fresh
  FROM data
), dup_mid AS (
  SELECT coalesce(sum(c), 0) AS v FROM (SELECT count(*) AS c FROM data WHERE merchant_id IS NOT NULL
                                        GROUP BY merchant_id HAVING count(*) > 1)
), dup_ev AS (
  SELECT coalesce(sum(c), 0) AS v FROM (SELECT count(*) AS c FROM data WHERE event_ids IS NOT NULL
                                        GROUP BY event_ids HAVING count(*) > 1)
), checks AS (
  SELECT 'VALID_CC_TOKEN' AS binding_id, 'NOT_NULL' AS rule_id, 'cc_token' AS column_id,
         'completeness' AS dimension, n AS rows_checked, tok_present AS success_count,
         n - tok_present AS failed_count, 0 AS null_count, CAST(NULL AS BIGINT) AS violation_count FROM r
  UNION ALL SELECT 'VALID_CC_TOKEN', 'NOT_BLANK', 'cc_token', 'completeness', n, tok_text, tok_blank, n - tok_present, NULL FROM r
  UNION ALL SELECT 'VALID_CC_TOKEN', 'NO_DUPLICATES_IN_COLUMN_GROUPS', 'cc_token', 'duplication', n,
         NULL, NULL, NULL, dup_mid.v FROM r, dup_mid
  UNION ALL SELECT 'VALID_MERCHANT_ID', 'NOT_NULL', 'merchant_id', 'completeness', n, mid_present, n - mid_present, 0, NULL FROM r
  UNION ALL SELECT 'VALID_MERCHANT_ID', 'NOT_BLANK', 'merchant_id', 'completeness', n, mid_text, mid_blank, n - mid_present, NULL FROM r
  UNION ALL SELECT 'NO_DUPLICATE_EVENT_IDS', 'NO_DUPLICATES_IN_COLUMN_GROUPS', 'event_ids', 'duplication', n,
         NULL, NULL, NULL, dup_ev.v FROM r, dup_ev
  UNION ALL SELECT 'NO_DELAYED_INGESTION_DAY_LEVEL', 'NO_DELAYED_INGESTION_DAY_LEVEL', 'cc_token',
         'timeliness', n, NULL, NULL, NULL, CASE WHEN fresh = 0 THEN 1 ELSE 0 END FROM r
)
SELECT binding_id, rule_id, column_id, dimension, CAST(rows_checked AS BIGINT) AS rows_checked,
       CAST(success_count AS BIGINT) AS success_count, CAST(failed_count AS BIGINT) AS failed_count,
       CAST(null_count AS BIGINT) AS null_count, CAST(violation_count AS BIGINT) AS violation_count,
       coalesce(violation_count = 0, failed_count = 0) AS passed
FROM checks
