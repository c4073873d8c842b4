-- Per valid arrival day: transaction rows joined to every loaded card and merchant, and the
-- rows that found no card and no merchant.
WITH a AS (
  SELECT r.*, CASE WHEN regexp_full_match(r.dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN try_strptime(r.dt, '%Y-%m-%d')::DATE END AS ingest_date
  FROM raw_auths r
), auth AS (
  SELECT a.cc_token, a.merchant_id, a.ingest_date
  FROM a
  LEFT JOIN card_read_types cr ON a.card_read_type = cr.code
  LEFT JOIN payment_methods pm ON a.payment_method = pm.pym_type_code
  LEFT JOIN trans_types tt ON a.trans_type = tt.trans_type
  LEFT JOIN swipe_codes sc ON a.swipe_type = sc.swipe_code
  WHERE a.ingest_date IS NOT NULL
), cards AS (
  SELECT token, 1 AS hit FROM raw_cards
  WHERE regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(dt, '%Y-%m-%d') IS NOT NULL
), merchants AS (
  SELECT m.merchant_id, 1 AS hit FROM raw_merchants m LEFT JOIN mcc_codes c ON m.mcc = c.mcc
  WHERE regexp_full_match(m.dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(m.dt, '%Y-%m-%d') IS NOT NULL
)
SELECT auth.ingest_date, count(*) AS rows,
       count(*) FILTER (WHERE cc.hit IS NULL) AS no_card,
       count(*) FILTER (WHERE mm.hit IS NULL) AS no_merchant
FROM auth
LEFT JOIN cards cc ON auth.cc_token = cc.token
LEFT JOIN merchants mm ON auth.merchant_id = mm.merchant_id
GROUP BY auth.ingest_date
