WITH checks AS (
    SELECT DISTINCT * FROM dq_results
), scored AS (
    SELECT entity, run_id, run_ts,
           CASE dimension WHEN 'duplication' THEN 'uniqueness' WHEN 'conformance' THEN 'conformity'
                          ELSE dimension END AS dim,
           CASE WHEN success_count IS NOT NULL AND failed_count IS NOT NULL
                THEN CASE WHEN success_count + failed_count > 0
                          THEN 100.0 * success_count / (success_count + failed_count) END
                WHEN passed THEN 100.0 WHEN NOT passed THEN 0.0 END AS score
    FROM checks
), dims AS (
    SELECT entity, run_id, dim, avg(score) AS score FROM scored
    WHERE dim IN ('timeliness', 'correctness', 'integrity', 'conformity', 'completeness', 'uniqueness', 'accuracy')
    GROUP BY entity, run_id, dim
), runs AS (
    SELECT entity, run_id, DATE '1970-01-01' + CAST(floor(max(run_ts) / 86400) AS INTEGER) AS last_profiling_date
    FROM checks GROUP BY entity, run_id
)
SELECT r.entity, r.run_id, avg(score) AS quality_score,
       max(score) FILTER (dim = 'timeliness'), max(score) FILTER (dim = 'correctness'),
       max(score) FILTER (dim = 'integrity'), max(score) FILTER (dim = 'conformity'),
       max(score) FILTER (dim = 'completeness'), max(score) FILTER (dim = 'uniqueness'),
       max(score) FILTER (dim = 'accuracy'), last_profiling_date
FROM runs r LEFT JOIN dims d ON d.entity = r.entity AND d.run_id = r.run_id
GROUP BY r.entity, r.run_id, last_profiling_date
