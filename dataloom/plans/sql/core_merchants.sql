-- Merchants of the working day, default country, category fields from every matching code row.
SELECT m.merchant_id, m.merchant_name, m.mcc, m.email, m.street, m.city, m.state,
       coalesce(m.country, 'USA') AS country, m.zip, m.latitude, m.longitude, m.owner_id,
       m.owner_name, m.terminal_ids,
       c.description AS Description, c.market_segment AS Market_Segment,
       c.industry_code_descritption AS Industry_Code_Description, c.industry_code AS Industry_Code,
       DATE '2024-03-14' AS ingest_date
FROM raw_merchants m
LEFT JOIN mcc_codes c ON m.mcc = c.mcc
WHERE m.dt = '2024-03-14'
