-- Classification per feed entity from the info types its profile found.
WITH profile AS (
  SELECT * FROM (VALUES ('customers_data'), ('cc_customers_data'), ('merchants_data'), ('auth_data')) e(entity)
), found AS (
  SELECT entity, info_type FROM (
    -- the same detectors as the sensitive-data profile, over every value
    SELECT 'customers_data' AS entity, v FROM (UNPIVOT (SELECT CAST(client_id AS VARCHAR) a, ssn b, first_name c, last_name d, gender e, street f, city g, state h, CAST(zip AS VARCHAR) i, CAST(city_pop AS VARCHAR) j, job k, dob l, email m, phonenum n, profile o, dt p FROM raw_customers) ON COLUMNS(*) INTO NAME col VALUE v)
    UNION ALL SELECT 'cc_customers_data', v FROM (UNPIVOT (SELECT CAST(cc_number AS VARCHAR) a, cc_expiry b, cc_provider c, CAST(cc_ccv AS VARCHAR) d, cc_card_type e, client_id f, token g, dt h FROM raw_cards) ON COLUMNS(*) INTO NAME col VALUE v)
    UNION ALL SELECT 'merchants_data', v FROM (UNPIVOT (SELECT merchant_id a, merchant_name b, CAST(mcc AS VARCHAR) c, email d, street e, city f, state g, country h, zip i, owner_id j, owner_name k, terminal_ids l, dt m FROM raw_merchants) ON COLUMNS(*) INTO NAME col VALUE v)
    UNION ALL SELECT 'auth_data', v FROM (UNPIVOT (SELECT cc_token a, merchant_id b, CAST(card_read_type AS VARCHAR) c, CAST(trans_type AS VARCHAR) d, CAST(payment_method AS VARCHAR) e, CAST(swipe_type AS VARCHAR) f, trans_amount g, trans_currency h, CAST(trans_auth_code AS VARCHAR) i, CAST(origination AS VARCHAR) j, CAST(is_pin_entry AS VARCHAR) k, CAST(is_signed AS VARCHAR) l, CAST(is_unattended AS VARCHAR) m, event_ids n, event o, dt p FROM raw_auths) ON COLUMNS(*) INTO NAME col VALUE v)
  ) x, LATERAL (SELECT trim(x.v, ' ') AS t) y,
  LATERAL (
    SELECT 'US_SOCIAL_SECURITY_NUMBER' AS info_type WHERE regexp_full_match(y.t, '[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{9}')
    UNION ALL SELECT 'CREDIT_CARD_NUMBER' WHERE regexp_full_match(y.t, '[0-9]{13,19}')
      AND list_sum(list_transform(range(length(y.t)), lambda i:
            CASE WHEN i % 2 = 1
                 THEN (CASE WHEN 2 * TRY_CAST(substr(y.t, length(y.t) - i, 1) AS INTEGER) > 9
                            THEN 2 * TRY_CAST(substr(y.t, length(y.t) - i, 1) AS INTEGER) - 9
                            ELSE 2 * TRY_CAST(substr(y.t, length(y.t) - i, 1) AS INTEGER) END)
                 ELSE TRY_CAST(substr(y.t, length(y.t) - i, 1) AS INTEGER) END)) % 10 = 0
    UNION ALL SELECT 'EMAIL_ADDRESS' WHERE regexp_full_match(y.t, '(?i)[a-z0-9._%+-]+@([a-z0-9-]+\.)+[a-z]{2,}')
    UNION ALL SELECT 'PHONE_NUMBER' WHERE regexp_full_match(y.t, '[0-9]{3}-[0-9]{3}-[0-9]{4}|\([0-9]{3}\) [0-9]{3}-[0-9]{4}|\+1 [0-9]{3} [0-9]{3} [0-9]{4}')
    UNION ALL SELECT 'IP_ADDRESS' WHERE regexp_full_match(y.t, '((25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])')
  ) z
  GROUP BY entity, info_type
), types AS (
  SELECT p.entity, list_sort(list(f.info_type) FILTER (WHERE f.info_type IS NOT NULL)) AS info_types
  FROM profile p LEFT JOIN found f ON f.entity = p.entity GROUP BY p.entity
)
SELECT entity,
       CASE WHEN list_has_any(info_types, ['US_SOCIAL_SECURITY_NUMBER', 'CREDIT_CARD_NUMBER']) THEN 'HIGH'
            WHEN list_has_any(info_types, ['EMAIL_ADDRESS', 'PHONE_NUMBER', 'IP_ADDRESS']) THEN 'MODERATE'
            ELSE 'LOW' END AS sensitivity_score,
       CASE WHEN list_has_any(info_types, ['US_SOCIAL_SECURITY_NUMBER', 'CREDIT_CARD_NUMBER']) THEN 'HIGH'
            WHEN list_has_any(info_types, ['EMAIL_ADDRESS', 'PHONE_NUMBER', 'IP_ADDRESS']) THEN 'MODERATE'
            ELSE 'LOW' END AS risk_score,
       coalesce(info_types, []) AS info_types, CAST(NULL AS VARCHAR) AS encryption_key_type,
       false AS is_pii, false AS is_confidential, false AS is_restricted, false AS is_public,
       false AS is_encrypted, DATE '2024-03-15' AS last_profiling_date
FROM types
