-- Requested cores of live, unarchived jobs per cluster and environment.
WITH latest AS (
    SELECT * FROM detail_responses
    QUALIFY row_number() OVER (PARTITION BY pipeline_name ORDER BY fetched_at DESC, request_id DESC) = 1
),
u AS (
    SELECT pipeline_name, fetched_at, body FROM latest
    WHERE status_code < 400 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
live AS (
    SELECT pipeline_name, body, CASE WHEN json_type(body, '$.clusterName') = 'VARCHAR' THEN json_extract_string(body, '$.clusterName') END AS cluster_name, CASE WHEN json_type(body, '$.runtimeConfiguration.environment') = 'VARCHAR' THEN json_extract_string(body, '$.runtimeConfiguration.environment') END AS environment FROM u
    WHERE CASE WHEN json_type(body, '$.live') = 'BOOLEAN' THEN CAST(json_extract(body, '$.live') AS BOOLEAN) END AND NOT coalesce(CASE WHEN json_type(body, '$.archived') = 'BOOLEAN' THEN CAST(json_extract(body, '$.archived') AS BOOLEAN) END, false)
),
p AS (
    SELECT u.pipeline_name, u.body, CAST(i - 1 AS INTEGER) AS pos, json_extract(u.body, '$.processorsList[' || (i - 1) || ']') AS proc
    FROM live u, range(1, CAST(coalesce(CASE WHEN json_type(u.body, '$.processorsList') = 'ARRAY' THEN json_array_length(u.body, '$.processorsList') END, 0) AS BIGINT) + 1) t(i)
)
SELECT l.cluster_name, l.environment, CAST(count(DISTINCT l.pipeline_name) AS BIGINT) AS jobs,
       CAST(count(p.pos) AS BIGINT) AS processors, CAST(coalesce(sum(CASE WHEN json_type(p.proc, '$.podContext.requestCores') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(p.proc, '$.podContext.requestCores') AS DOUBLE) END), 0.0) AS DOUBLE) AS total_cores
FROM live l LEFT JOIN p USING (pipeline_name)
GROUP BY 1, 2
