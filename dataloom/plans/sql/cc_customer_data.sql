-- One day of the card feed with its ingest date; copies kept.
SELECT cc_number, cc_expiry, cc_provider, cc_ccv, cc_card_type, client_id, token,
       DATE '2024-03-14' AS ingest_date
FROM raw_cards
WHERE dt = '2024-03-14'
