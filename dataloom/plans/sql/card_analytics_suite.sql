-- The card analytics suite over credit_card_transaction_data of every valid day, as of 2024-03-15.
-- Transactions are joined to every loaded card (on token) and merchant (on merchant id).
WITH a AS (
  SELECT r.*, CASE WHEN regexp_full_match(r.dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN try_strptime(r.dt, '%Y-%m-%d')::DATE END AS ingest_date
  FROM raw_auths r
), auth AS (
  SELECT a.cc_token, a.merchant_id, a.event_ids, a.ingest_date
  FROM a
  LEFT JOIN card_read_types cr ON a.card_read_type = cr.code
  LEFT JOIN payment_methods pm ON a.payment_method = pm.pym_type_code
  LEFT JOIN trans_types tt ON a.trans_type = tt.trans_type
  LEFT JOIN swipe_codes sc ON a.swipe_type = sc.swipe_code
  WHERE a.ingest_date IS NOT NULL
), cards AS (
  SELECT token FROM raw_cards WHERE regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                AND try_strptime(dt, '%Y-%m-%d') IS NOT NULL
), merchants AS (
  SELECT m.merchant_id FROM raw_merchants m LEFT JOIN mcc_codes c ON m.mcc = c.mcc
  WHERE regexp_full_match(m.dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(m.dt, '%Y-%m-%d') IS NOT NULL
), data AS (
  SELECT auth.cc_token, mm.merchant_id, auth.event_ids, auth.ingest_date
  FROM auth
  LEFT JOIN cards cc ON auth.cc_token = cc.token
  LEFT JOIN merchants mm ON auth.merchant_id = mm.merchant_id
), r AS (
  SELECT count(*) AS n,
         count(cc_token) AS tok_present,
         count(*) FILTER (WHERE regexp_matches(cc_token, '[^ \t\r\n\f\v]')) AS tok_text,
         count(*) FILTER (WHERE cc_token IS NOT NULL AND NOT regexp_matches(cc_token, '[^ \t\r\n\f\v]')) AS tok_blank,
         count(merchant_id) AS mid_present,
         count(*) FILTER (WHERE regexp_matches(merchant_id, '[^ \t\r\n\f\v]')) AS mid_text,
         count(*) FILTER (WHERE merchant_id IS NOT NULL AND NOT regexp_matches(merchant_id, '[^ \t\r\n\f\v]')) AS mid_blank,
         count(*) FILTER (WHERE ingest_date >= DATE '2024-03-14') AS fresh
  FROM data
), dup_ev AS (
  SELECT coalesce(sum(k), 0) AS v FROM (SELECT count(*) AS k FROM data WHERE event_ids IS NOT NULL
                                        GROUP BY event_ids HAVING count(*) > 1)
), checks AS (
  SELECT 'VALID_CC_TOKEN' AS binding_id, 'NOT_NULL' AS rule_id, 'card_info.cc_token' AS column_id,
         'completeness' AS dimension, n AS rows_checked, tok_present AS success_count,
         n - tok_present AS failed_count, 0 AS null_count, CAST(NULL AS BIGINT) AS violation_count FROM r
  UNION ALL SELECT 'VALID_CC_TOKEN', 'NOT_BLANK', 'card_info.cc_token', 'completeness', n, tok_text, tok_blank, n - tok_present, NULL FROM r
  UNION ALL SELECT 'VALID_MERCHANT_ID', 'NOT_NULL', 'merchant_info.merchant_id', 'completeness', n, mid_present, n - mid_present, 0, NULL FROM r
  UNION ALL SELECT 'VALID_MERCHANT_ID', 'NOT_BLANK', 'merchant_info.merchant_id', 'completeness', n, mid_text, mid_blank, n - mid_present, NULL FROM r
  UNION ALL SELECT 'NO_DUPLICATE_EVENT_IDS', 'NO_DUPLICATES_IN_COLUMN_GROUPS', 'originating_event.event_ids', 'duplication', n,
         NULL, NULL, NULL, dup_ev.v FROM r, dup_ev
  UNION ALL SELECT 'NO_DELAYED_INGESTION_DAY_LEVEL', 'NO_DELAYED_INGESTION_DAY_LEVEL', 'ingest_date',
         'timeliness', n, NULL, NULL, NULL, CASE WHEN fresh = 0 THEN 1 ELSE 0 END FROM r
)
SELECT binding_id, rule_id, column_id, dimension, CAST(rows_checked AS BIGINT) AS rows_checked,
       CAST(success_count AS BIGINT) AS success_count, CAST(failed_count AS BIGINT) AS failed_count,
       CAST(null_count AS BIGINT) AS null_count, CAST(violation_count AS BIGINT) AS violation_count,
       coalesce(violation_count = 0, failed_count = 0) AS passed
FROM checks
