-- The merchant feed with ingest_date added by the shipped load SQL.
SELECT *, CAST(strptime(dt, '%Y-%m-%d') AS DATE) AS ingest_date FROM raw_merchants
