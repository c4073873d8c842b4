-- Authorizations of the working day, each with its decoded event, its card, merchant and customer.
-- Cards and merchants of every valid arrival day take part; a match on several days repeats the row.
WITH cards AS (
  SELECT * FROM raw_cards
  WHERE regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(dt, '%Y-%m-%d') IS NOT NULL
), merchants AS (
  SELECT m.* FROM raw_merchants m LEFT JOIN mcc_codes k ON m.mcc = k.mcc
  WHERE regexp_full_match(m.dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(m.dt, '%Y-%m-%d') IS NOT NULL
)
SELECT {
         'card_read_type': {'code': cr.code, 'entry_mode': cr.entry_mode},
         'trans_type': {'trans_type': tt.trans_type, 'value': tt.value},
         'payment_method': {'pym_type_code': pm.pym_type_code, 'pymt_name': pm.pymt_name},
         'swipe_type': {'swipe_code': sc.swipe_code, 'swipe_value': sc.swipe_value},
         'trans_start_ts': make_timestamp(CAST(round(a.trans_start_ts) AS BIGINT) * 1000000),
         'trans_end_ts': make_timestamp(CAST(round(a.trans_end_ts) AS BIGINT) * 1000000),
         'amount': {'trans_amount': a.trans_amount, 'trans_currency': a.trans_currency},
         'authorization_response': {
           'trans_auth_code': a.trans_auth_code, 'trans_auth_date': a.trans_auth_date, 'origination': a.origination,
           'is_pin_entry': a.is_pin_entry, 'is_signed': a.is_signed, 'is_unattended': a.is_unattended},
         'event_ids': a.event_ids, 'event': a.event
       } AS originating_event,
       {'cc_token': a.cc_token, 'cc_number': c.cc_number, 'cc_expiry': c.cc_expiry, 'cc_provider': c.cc_provider,
        'cc_ccv': c.cc_ccv, 'cc_card_type': c.cc_card_type} AS card_info,
       {'merchant_id': m.merchant_id, 'merchant_name': m.merchant_name, 'mcc': m.mcc, 'email': m.email,
        'street': m.street, 'city': m.city, 'state': m.state,
        'country': CASE WHEN m.merchant_id IS NOT NULL THEN coalesce(m.country, 'USA') END, 'zip': m.zip,
        'latitude': m.latitude, 'longitude': m.longitude, 'owner_id': m.owner_id, 'owner_name': m.owner_name,
        'terminal_ids': m.terminal_ids} AS merchant_info,
       {'client_id': c.client_id} AS customer_info,
       CAST(NULL AS BIGINT) AS version, DATE '2024-03-14' AS ingest_date
FROM raw_auths a
LEFT JOIN card_read_types cr ON a.card_read_type = cr.code
LEFT JOIN trans_types tt ON a.trans_type = tt.trans_type
LEFT JOIN payment_methods pm ON a.payment_method = pm.pym_type_code
LEFT JOIN swipe_codes sc ON a.swipe_type = sc.swipe_code
LEFT JOIN cards c ON a.cc_token = c.token
LEFT JOIN merchants m ON a.merchant_id = m.merchant_id
WHERE a.dt = '2024-03-14'
