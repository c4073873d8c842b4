-- Sensitive info types per feed column: non-null values and values matching each type whole,
-- after trimming spaces. Card numbers must pass the Luhn check. Rows only where something matched.
WITH vals AS (
  SELECT 'customers_data' AS entity, u.column_path, trim(u.v, ' ') AS v
  FROM (UNPIVOT (SELECT CAST(client_id AS VARCHAR) AS client_id, CAST(ssn AS VARCHAR) AS ssn,
                        CAST(first_name AS VARCHAR) AS first_name, CAST(last_name AS VARCHAR) AS last_name,
                        CAST(gender AS VARCHAR) AS gender, CAST(street AS VARCHAR) AS street,
                        CAST(city AS VARCHAR) AS city, CAST(state AS VARCHAR) AS state,
                        CAST(zip AS VARCHAR) AS zip, CAST(city_pop AS VARCHAR) AS city_pop,
                        CAST(job AS VARCHAR) AS job, CAST(dob AS VARCHAR) AS dob,
                        CAST(email AS VARCHAR) AS email, CAST(phonenum AS VARCHAR) AS phonenum,
                        CAST(profile AS VARCHAR) AS profile, CAST(dt AS VARCHAR) AS dt
                 FROM raw_customers)
        ON COLUMNS(*) INTO NAME column_path VALUE v) u
  UNION ALL
  SELECT 'cc_customers_data', u.column_path, trim(u.v, ' ')
  FROM (UNPIVOT (SELECT CAST(cc_number AS VARCHAR) AS cc_number, CAST(cc_expiry AS VARCHAR) AS cc_expiry,
                        CAST(cc_provider AS VARCHAR) AS cc_provider, CAST(cc_ccv AS VARCHAR) AS cc_ccv,
                        CAST(cc_card_type AS VARCHAR) AS cc_card_type, CAST(client_id AS VARCHAR) AS client_id,
                        CAST(token AS VARCHAR) AS token, CAST(dt AS VARCHAR) AS dt
                 FROM raw_cards)
        ON COLUMNS(*) INTO NAME column_path VALUE v) u
  UNION ALL
  SELECT 'merchants_data', u.column_path, trim(u.v, ' ')
  FROM (UNPIVOT (SELECT CAST(merchant_id AS VARCHAR) AS merchant_id, CAST(merchant_name AS VARCHAR) AS merchant_name,
                        CAST(mcc AS VARCHAR) AS mcc, CAST(email AS VARCHAR) AS email,
                        CAST(street AS VARCHAR) AS street, CAST(city AS VARCHAR) AS city,
                        CAST(state AS VARCHAR) AS state, CAST(country AS VARCHAR) AS country,
                        CAST(zip AS VARCHAR) AS zip, CAST(owner_id AS VARCHAR) AS owner_id,
                        CAST(owner_name AS VARCHAR) AS owner_name, CAST(terminal_ids AS VARCHAR) AS terminal_ids,
                        CAST(dt AS VARCHAR) AS dt
                 FROM raw_merchants)
        ON COLUMNS(*) INTO NAME column_path VALUE v) u
  UNION ALL
  SELECT 'auth_data', u.column_path, trim(u.v, ' ')
  FROM (UNPIVOT (SELECT CAST(cc_token AS VARCHAR) AS cc_token, CAST(merchant_id AS VARCHAR) AS merchant_id,
                        CAST(card_read_type AS VARCHAR) AS card_read_type, CAST(trans_type AS VARCHAR) AS trans_type,
                        CAST(payment_method AS VARCHAR) AS payment_method, CAST(swipe_type AS VARCHAR) AS swipe_type,
                        CAST(trans_amount AS VARCHAR) AS trans_amount, CAST(trans_currency AS VARCHAR) AS trans_currency,
                        CAST(trans_auth_code AS VARCHAR) AS trans_auth_code, CAST(origination AS VARCHAR) AS origination,
                        CAST(is_pin_entry AS VARCHAR) AS is_pin_entry, CAST(is_signed AS VARCHAR) AS is_signed,
                        CAST(is_unattended AS VARCHAR) AS is_unattended, CAST(event_ids AS VARCHAR) AS event_ids,
                        CAST(event AS VARCHAR) AS event, CAST(dt AS VARCHAR) AS dt
                 FROM raw_auths)
        ON COLUMNS(*) INTO NAME column_path VALUE v) u
), typed AS (
  SELECT entity, column_path, v,
         regexp_full_match(v, '[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{9}') AS is_ssn,
         regexp_full_match(v, '[0-9]{13,19}')
           AND list_sum(list_transform(range(length(v)), lambda i:
                 CASE WHEN i % 2 = 1
                      THEN (CASE WHEN 2 * TRY_CAST(substr(v, length(v) - i, 1) AS INTEGER) > 9
                                 THEN 2 * TRY_CAST(substr(v, length(v) - i, 1) AS INTEGER) - 9
                                 ELSE 2 * TRY_CAST(substr(v, length(v) - i, 1) AS INTEGER) END)
                      ELSE TRY_CAST(substr(v, length(v) - i, 1) AS INTEGER) END)) % 10 = 0 AS is_card,
         regexp_full_match(v, '(?i)[a-z0-9._%+-]+@([a-z0-9-]+\.)+[a-z]{2,}') AS is_email,
         regexp_full_match(v, '[0-9]{3}-[0-9]{3}-[0-9]{4}|\([0-9]{3}\) [0-9]{3}-[0-9]{4}|\+1 [0-9]{3} [0-9]{3} [0-9]{4}') AS is_phone,
         regexp_full_match(v, '((25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])') AS is_ip
  FROM vals
), counted AS (
  SELECT entity, column_path, count(v) AS non_null_count,
         count(*) FILTER (WHERE is_ssn) AS ssn, count(*) FILTER (WHERE is_card) AS card,
         count(*) FILTER (WHERE is_email) AS email, count(*) FILTER (WHERE is_phone) AS phone,
         count(*) FILTER (WHERE is_ip) AS ip
  FROM typed GROUP BY entity, column_path
)
SELECT entity, column_path, info_type, non_null_count, match_count FROM (
  SELECT entity, column_path, 'US_SOCIAL_SECURITY_NUMBER' AS info_type, non_null_count, ssn AS match_count FROM counted
  UNION ALL SELECT entity, column_path, 'CREDIT_CARD_NUMBER', non_null_count, card FROM counted
  UNION ALL SELECT entity, column_path, 'EMAIL_ADDRESS', non_null_count, email FROM counted
  UNION ALL SELECT entity, column_path, 'PHONE_NUMBER', non_null_count, phone FROM counted
  UNION ALL SELECT entity, column_path, 'IP_ADDRESS', non_null_count, ip FROM counted
) WHERE match_count > 0
