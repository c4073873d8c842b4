-- Authorizations of the working day with four codes decoded and epochs as whole-second timestamps.
SELECT a.cc_token, a.merchant_id,
       cr.code AS card_read_type, cr.entry_mode, tt.trans_type, tt.value,
       pm.pym_type_code AS payment_method, pm.pymt_name, sc.swipe_code, sc.swipe_value,
       make_timestamp(CAST(round(a.trans_start_ts) AS BIGINT) * 1000000) AS trans_start_ts,
       make_timestamp(CAST(round(a.trans_end_ts) AS BIGINT) * 1000000) AS trans_end_ts,
       a.trans_amount, a.trans_currency, a.trans_auth_code, a.trans_auth_date, a.origination,
       a.is_pin_entry, a.is_signed, a.is_unattended, a.event_ids, a.event,
       CAST(NULL AS BIGINT) AS version, DATE '2024-03-14' AS ingest_date
FROM raw_auths a
LEFT JOIN card_read_types cr ON a.card_read_type = cr.code
LEFT JOIN payment_methods pm ON a.payment_method = pm.pym_type_code
LEFT JOIN trans_types tt ON a.trans_type = tt.trans_type
LEFT JOIN swipe_codes sc ON a.swipe_type = sc.swipe_code
WHERE a.dt = '2024-03-14'
