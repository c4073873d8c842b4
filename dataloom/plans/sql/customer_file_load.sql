-- The refined customer table loaded from landing lines: well-formed data lines only,
-- dt from the path and ingest_date from dt.
WITH clean AS (
  SELECT path, line_no, regexp_replace(line, '\r$', '') AS text FROM customer_files
), headers AS (
  SELECT path, string_split(text, '|') AS header FROM clean WHERE line_no = 1
), data AS (
  SELECT c.path, c.line_no, string_split(c.text, '|') AS f, h.header
  FROM clean c LEFT JOIN headers h ON h.path = c.path
  WHERE c.line_no > 1 AND c.text <> ''
), fields AS (
  SELECT path, line_no, f, header,
         nullif(f[list_position(header, 'client_id')], '') AS client_id,
         nullif(f[list_position(header, 'ssn')], '') AS ssn,
         nullif(f[list_position(header, 'first_name')], '') AS first_name,
         nullif(f[list_position(header, 'last_name')], '') AS last_name,
         nullif(f[list_position(header, 'gender')], '') AS gender,
         nullif(f[list_position(header, 'street')], '') AS street,
         nullif(f[list_position(header, 'city')], '') AS city,
         nullif(f[list_position(header, 'state')], '') AS state,
         nullif(f[list_position(header, 'zip')], '') AS zip_t,
         nullif(f[list_position(header, 'latitude')], '') AS lat_t,
         nullif(f[list_position(header, 'longitude')], '') AS lon_t,
         nullif(f[list_position(header, 'city_pop')], '') AS pop_t,
         nullif(f[list_position(header, 'job')], '') AS job,
         nullif(f[list_position(header, 'dob')], '') AS dob,
         nullif(f[list_position(header, 'email')], '') AS email,
         nullif(f[list_position(header, 'phonenum')], '') AS phonenum,
         nullif(f[list_position(header, 'profile')], '') AS profile,
         nullif(f[list_position(header, 'loyalty_tier')], '') AS loyalty_tier
  FROM data
)
SELECT client_id, ssn, first_name, last_name, gender, street, city, state,
       TRY_CAST(zip_t AS BIGINT) AS zip, TRY_CAST(lat_t AS DOUBLE) AS latitude,
       TRY_CAST(lon_t AS DOUBLE) AS longitude, TRY_CAST(pop_t AS BIGINT) AS city_pop, job, dob, email,
       phonenum, profile, regexp_extract(path, 'dt=([^/]*)', 1) AS dt,
       CASE WHEN regexp_full_match(regexp_extract(path, 'dt=([^/]*)', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(regexp_extract(path, 'dt=([^/]*)', 1), '%Y-%m-%d')::DATE END AS ingest_date
FROM fields
WHERE NOT (len(f) <> len(header)
           OR (zip_t IS NOT NULL AND TRY_CAST(zip_t AS BIGINT) IS NULL)
           OR (lat_t IS NOT NULL AND TRY_CAST(lat_t AS DOUBLE) IS NULL)
           OR (lon_t IS NOT NULL AND TRY_CAST(lon_t AS DOUBLE) IS NULL)
           OR (pop_t IS NOT NULL AND TRY_CAST(pop_t AS BIGINT) IS NULL))
