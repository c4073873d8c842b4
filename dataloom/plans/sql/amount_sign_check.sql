-- Amounts read as plain decimals: zero-or-positive and strictly positive rules.
WITH v AS (
  SELECT trans_amount AS t,
         regexp_full_match(trans_amount, '-?[0-9]+(\.[0-9]+)?') AS is_number,
         TRY_CAST(trans_amount AS DOUBLE) AS x
  FROM raw_auths
), r AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE t IS NOT NULL AND is_number AND x >= 0) AS zp_ok,
         count(*) FILTER (WHERE t IS NOT NULL AND (NOT is_number OR x < 0)) AS zp_bad,
         count(*) FILTER (WHERE t IS NOT NULL AND is_number AND x > 0) AS p_ok,
         count(*) FILTER (WHERE t IS NOT NULL AND (NOT is_number OR x <= 0)) AS p_bad,
         count(*) FILTER (WHERE t IS NULL) AS nulls
  FROM v
)
SELECT 'VALUE_ZERO_OR_POSITIVE' AS rule_id, 'correctness' AS dimension, n AS rows_checked,
       zp_ok AS success_count, zp_bad AS failed_count, nulls AS null_count, zp_bad = 0 AS passed FROM r
UNION ALL
SELECT 'VALUE_POSITIVE', 'correctness', n, p_ok, p_bad, nulls, p_bad = 0 FROM r
