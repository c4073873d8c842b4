-- core_merchants rows per business day (a merchant row once per matching category code row).
SELECT CAST(m.dt AS DATE) AS ingest_date, count(*) AS rows
FROM raw_merchants m LEFT JOIN mcc_codes c ON m.mcc = c.mcc
WHERE m.dt BETWEEN '2024-03-01' AND '2024-03-14'
GROUP BY 1
