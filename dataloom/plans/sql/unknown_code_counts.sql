-- Authorization rows per code family and code that no lookup row decodes (null codes included).
WITH pairs AS (
  SELECT 'card_read_type' AS family, card_read_type AS code FROM raw_auths
  UNION ALL SELECT 'trans_type', trans_type FROM raw_auths
  UNION ALL SELECT 'payment_method', payment_method FROM raw_auths
  UNION ALL SELECT 'swipe_type', swipe_type FROM raw_auths
), known AS (
  SELECT 'card_read_type' AS family, code FROM card_read_types
  UNION ALL SELECT 'trans_type', trans_type FROM trans_types
  UNION ALL SELECT 'payment_method', pym_type_code FROM payment_methods
  UNION ALL SELECT 'swipe_type', swipe_code FROM swipe_codes
)
SELECT p.family, p.code, count(*) AS rows
FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.family = p.family AND k.code = p.code)
GROUP BY p.family, p.code
