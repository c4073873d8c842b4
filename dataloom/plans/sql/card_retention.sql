-- Refined cards kept for 365 days before 2024-03-14: ingest dates after 2023-03-15.
SELECT cc_number, cc_expiry, cc_provider, cc_ccv, cc_card_type, client_id, token, dt, d AS ingest_date
FROM (SELECT *, CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN try_strptime(dt, '%Y-%m-%d')::DATE END AS d FROM raw_cards)
WHERE d > DATE '2023-03-15'
