-- credit_card_transaction_data rows per business day d: the day's decoded authorizations joined
-- to the card and merchant partitions written by then (business days up to d).
WITH auth AS (
  SELECT a.cc_token, a.merchant_id, a.dt
  FROM raw_auths a
  LEFT JOIN card_read_types cr ON a.card_read_type = cr.code
  LEFT JOIN payment_methods pm ON a.payment_method = pm.pym_type_code
  LEFT JOIN trans_types tt ON a.trans_type = tt.trans_type
  LEFT JOIN swipe_codes sc ON a.swipe_type = sc.swipe_code
  WHERE a.dt BETWEEN '2024-03-01' AND '2024-03-14'
), cards AS (
  SELECT token, dt FROM raw_cards WHERE dt BETWEEN '2024-03-01' AND '2024-03-14'
), merchants AS (
  SELECT m.merchant_id, m.dt FROM raw_merchants m LEFT JOIN mcc_codes c ON m.mcc = c.mcc
  WHERE m.dt BETWEEN '2024-03-01' AND '2024-03-14'
)
SELECT CAST(auth.dt AS DATE) AS ingest_date, count(*) AS rows
FROM auth
LEFT JOIN cards cc ON auth.cc_token = cc.token AND cc.dt <= auth.dt
LEFT JOIN merchants mm ON auth.merchant_id = mm.merchant_id AND mm.dt <= auth.dt
GROUP BY 1
