-- SSN values (nulls as one group) held by more than one customer row.
SELECT ssn, count(*) AS row_count FROM raw_customers GROUP BY ssn HAVING count(*) > 1
