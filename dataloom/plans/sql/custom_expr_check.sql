-- Merchant zips of exactly five characters.
SELECT 'ZIP_FIVE_CHARS' AS rule_id, 'zip' AS column_id, 'conformance' AS dimension,
       count(*) AS rows_checked,
       count(*) FILTER (WHERE length(zip) = 5) AS success_count,
       count(*) FILTER (WHERE length(zip) <> 5) AS failed_count,
       count(*) FILTER (WHERE zip IS NULL) AS null_count,
       count(*) FILTER (WHERE length(zip) <> 5) = 0 AS passed
FROM raw_merchants
