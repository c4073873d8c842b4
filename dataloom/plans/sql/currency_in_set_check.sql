-- Currency exactly GBP, JPY or USD.
SELECT 'VALID_CURRENCY_ID' AS rule_id, 'trans_currency' AS column_id, 'integrity' AS dimension,
       count(*) AS rows_checked,
       count(*) FILTER (WHERE trans_currency IN ('GBP', 'JPY', 'USD')) AS success_count,
       count(*) FILTER (WHERE trans_currency NOT IN ('GBP', 'JPY', 'USD')) AS failed_count,
       count(*) FILTER (WHERE trans_currency IS NULL) AS null_count,
       count(*) FILTER (WHERE trans_currency NOT IN ('GBP', 'JPY', 'USD')) = 0 AS passed
FROM raw_auths
