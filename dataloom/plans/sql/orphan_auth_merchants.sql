-- Authorizations whose non-null merchant id is in no merchant feed row.
SELECT a.event_ids, a.merchant_id, a.dt
FROM raw_auths a
WHERE a.merchant_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_merchants m WHERE m.merchant_id = a.merchant_id)
