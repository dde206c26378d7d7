-- Processor steps and jobs per environment, runtime engine and execution engine.
WITH latest AS (
    SELECT * FROM detail_responses
    QUALIFY row_number() OVER (PARTITION BY pipeline_name ORDER BY fetched_at DESC, request_id DESC) = 1
),
u AS (
    SELECT pipeline_name, fetched_at, body FROM latest
    WHERE status_code < 400 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
p AS (
    SELECT u.pipeline_name, u.body, CAST(i - 1 AS INTEGER) AS pos, json_extract(u.body, '$.processorsList[' || (i - 1) || ']') AS proc
    FROM u, range(1, CAST(coalesce(CASE WHEN json_type(u.body, '$.processorsList') = 'ARRAY' THEN json_array_length(u.body, '$.processorsList') END, 0) AS BIGINT) + 1) t(i)
)
SELECT CASE WHEN json_type(body, '$.runtimeConfiguration.environment') = 'VARCHAR' THEN json_extract_string(body, '$.runtimeConfiguration.environment') END AS environment, CASE WHEN json_type(body, '$.runtimeConfiguration.runtimeEngine') = 'VARCHAR' THEN json_extract_string(body, '$.runtimeConfiguration.runtimeEngine') END AS runtime_engine,
       CASE WHEN json_type(proc, '$.runtimeConfiguration.executionEngine') = 'VARCHAR' THEN json_extract_string(proc, '$.runtimeConfiguration.executionEngine') END AS execution_engine,
       CAST(count(DISTINCT pipeline_name) AS BIGINT) AS jobs, CAST(count(*) AS BIGINT) AS processors
FROM p GROUP BY 1, 2, 3
