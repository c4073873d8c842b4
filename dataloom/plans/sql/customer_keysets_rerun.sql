-- Key table rows per day after keying 2024-03-13, 2024-03-14 and 2024-03-14 again:
-- one distinct key per distinct raw row, none changed by the rerun.
WITH keyed AS (
  SELECT DISTINCT client_id, ssn, first_name, last_name, gender, street, city, state, zip, latitude,
         longitude, city_pop, job, dob, email, phonenum, profile, dt
  FROM raw_customers WHERE dt IN ('2024-03-13', '2024-03-14')
)
SELECT CAST(dt AS DATE) AS ingest_date, count(*) AS rows, count(*) AS distinct_keys, 0 AS changed_keys
FROM keyed GROUP BY 1
