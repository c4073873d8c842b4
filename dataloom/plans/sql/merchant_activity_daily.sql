WITH deliveries AS (
    SELECT DISTINCT event_ids, merchant_id, event, trans_start_ts, trans_amount, trans_currency
    FROM raw_auths WHERE event_ids IS NOT NULL
    UNION ALL
    SELECT event_ids, merchant_id, event, trans_start_ts, trans_amount, trans_currency
    FROM raw_auths WHERE event_ids IS NULL
), read AS (
    SELECT *, DATE '1970-01-01' + CAST(floor(trans_start_ts / 86400) AS INTEGER) AS event_date,
           CASE WHEN regexp_full_match(trans_amount, '-?[0-9]{1,15}\.[0-9]{2}')
                THEN CAST(trans_amount AS DECIMAL(17, 2)) END AS amount
    FROM deliveries
)
SELECT merchant_id, event_date, event, trans_currency, count(*) AS events,
       CAST(sum(amount) AS DECIMAL(38, 2)) AS amount, count(*) - count(amount) AS unread_amounts
FROM read GROUP BY merchant_id, event_date, event, trans_currency
