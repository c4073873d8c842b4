WITH days AS (
    SELECT *, try_strptime(dt, '%Y-%m-%d')::DATE AS day FROM raw_customers
    WHERE client_id IS NOT NULL AND regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(dt, '%Y-%m-%d') IS NOT NULL
), contacts AS (
    SELECT client_id, day, 'address' AS kind, street, city, state, zip AS zip_code, NULL AS contact FROM days
    WHERE street IS NOT NULL OR city IS NOT NULL OR state IS NOT NULL OR zip IS NOT NULL
    UNION ALL
    SELECT client_id, day, 'phone', NULL, NULL, NULL, NULL, phonenum FROM days WHERE phonenum IS NOT NULL
    UNION ALL
    SELECT client_id, day, 'email', NULL, NULL, NULL, NULL, email FROM days WHERE email IS NOT NULL
)
SELECT client_id, kind, street, city, state, zip_code, contact,
       CASE WHEN max(day) = (SELECT max(d.day) FROM days d WHERE d.client_id = c.client_id)
            THEN 'current' ELSE 'previous' END AS status,
       min(day) AS first_seen, max(day) AS last_seen
FROM contacts c GROUP BY client_id, kind, street, city, state, zip_code, contact
