-- Landing inventory per entity and date partition: formats, files, lines and bytes.
SELECT regexp_extract(path, '^([^/]+)/', 1) AS entity,
       regexp_extract(path, '/dt=([^/]*)/', 1) AS dt,
       string_agg(DISTINCT lower(regexp_extract(path, '\.([^./]+)$', 1)), ',') AS format,
       count(DISTINCT path) AS files, count(*) AS lines,
       CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS bytes
FROM customer_files
GROUP BY 1, 2
