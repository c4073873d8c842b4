-- Deduplicated customers of the working day with nested contact history. Rows equal in all
-- columns but the coordinates keep the smallest latitude, then longitude, nulls last.
WITH day AS (SELECT * FROM raw_customers WHERE dt = '2024-03-14'),
ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY client_id, ssn, first_name, last_name, gender, street, city, state, zip,
                        city_pop, job, dob, email, phonenum, profile
           ORDER BY latitude ASC NULLS LAST, longitude ASC NULLS LAST) AS rn
  FROM day
)
SELECT client_id, ssn, first_name, CAST(NULL AS BIGINT) AS middle_name, last_name,
       CASE WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(dob, '%Y-%m-%d')::DATE END AS dob,
       gender,
       [{'status': 'current', 'street': street, 'city': city, 'state': state, 'zip_code': zip,
         'WKT': CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL
                     THEN 'POINT(' || CAST(longitude AS VARCHAR) || ' ' || CAST(latitude AS VARCHAR) || ')' END,
         'modify_date': CAST(NULL AS BIGINT)}] AS address_with_history,
       [{'primary': phonenum, 'secondary': CAST(NULL AS BIGINT), 'modify_date': CAST(NULL AS BIGINT)}] AS phone_num,
       [{'status': 'current', 'primary': email, 'secondary': CAST(NULL AS BIGINT),
         'modify_date': CAST(NULL AS BIGINT)}] AS email,
       DATE '2024-03-14' AS ingest_date
FROM ranked WHERE rn = 1
