-- The converted authorization feed read back: every row as often as in the input.
SELECT cc_token, merchant_id, card_read_type, trans_type, payment_method, swipe_type, trans_start_ts,
       trans_end_ts, trans_amount, trans_currency, trans_auth_code, trans_auth_date, origination,
       is_pin_entry, is_signed, is_unattended, event_ids, event, dt
FROM raw_auths
