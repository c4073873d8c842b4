-- Rows and top-level columns of each reference table after one load.
SELECT 'mcc_codes' AS lookup, count(*) AS rows, 5 AS columns FROM mcc_codes
UNION ALL SELECT 'card_read_types', count(*), 2 FROM card_read_types
UNION ALL SELECT 'trans_types', count(*), 2 FROM trans_types
UNION ALL SELECT 'payment_methods', count(*), 2 FROM payment_methods
UNION ALL SELECT 'swipe_codes', count(*), 2 FROM swipe_codes
UNION ALL SELECT 'zip_areas', count(*), 4 FROM zip_areas
