-- auth_table per business day: rows and rows whose four codes all found a lookup row.
SELECT CAST(a.dt AS DATE) AS ingest_date, count(*) AS rows,
       count(*) FILTER (WHERE cr.code IS NOT NULL AND tt.trans_type IS NOT NULL
                          AND pm.pym_type_code IS NOT NULL AND sc.swipe_code IS NOT NULL) AS decoded
FROM raw_auths a
LEFT JOIN card_read_types cr ON a.card_read_type = cr.code
LEFT JOIN payment_methods pm ON a.payment_method = pm.pym_type_code
LEFT JOIN trans_types tt ON a.trans_type = tt.trans_type
LEFT JOIN swipe_codes sc ON a.swipe_type = sc.swipe_code
WHERE a.dt BETWEEN '2024-03-01' AND '2024-03-14'
GROUP BY 1
