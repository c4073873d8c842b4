-- Every customer row whose non-null client_id occurs more than once.
SELECT c.*
FROM raw_customers c
WHERE c.client_id IN (SELECT client_id FROM raw_customers WHERE client_id IS NOT NULL
                      GROUP BY client_id HAVING count(*) > 1)
