-- Customer rows whose SSN is held by two or more distinct client ids.
SELECT client_id, ssn, dt
FROM raw_customers
WHERE ssn IN (SELECT ssn FROM raw_customers WHERE ssn IS NOT NULL AND client_id IS NOT NULL
              GROUP BY ssn HAVING count(DISTINCT client_id) >= 2)
