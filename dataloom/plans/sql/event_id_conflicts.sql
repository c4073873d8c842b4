-- Event ids delivered more than once: deliveries, distinct whole-row versions, distinct days.
SELECT event_ids, count(*) AS deliveries,
       count(DISTINCT (cc_token, merchant_id, card_read_type, trans_type, payment_method, swipe_type,
                       trans_start_ts, trans_end_ts, trans_amount, trans_currency, trans_auth_code,
                       trans_auth_date, origination, is_pin_entry, is_signed, is_unattended,
                       event_ids, event, dt)) AS versions,
       count(DISTINCT dt) AS dts
FROM raw_auths
WHERE event_ids IS NOT NULL
GROUP BY event_ids
HAVING count(*) > 1
