-- One row per processor step of each latest usable config.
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
SELECT pipeline_name, pos, CASE WHEN json_type(proc, '$.order') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(proc, '$.order') AS BIGINT) END AS step_order, CASE WHEN json_type(proc, '$.processorName') = 'VARCHAR' THEN json_extract_string(proc, '$.processorName') END AS processor_name,
       CASE WHEN json_type(proc, '$.processorType') = 'VARCHAR' THEN json_extract_string(proc, '$.processorType') END AS processor_type, CASE WHEN json_type(proc, '$.runtimeConfiguration.executionEngine') = 'VARCHAR' THEN json_extract_string(proc, '$.runtimeConfiguration.executionEngine') END AS execution_engine,
       CASE WHEN json_type(proc, '$.podContext.requestCores') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(proc, '$.podContext.requestCores') AS DOUBLE) END AS request_cores, CASE WHEN json_type(proc, '$.podContext.requestMemory') = 'VARCHAR' THEN json_extract_string(proc, '$.podContext.requestMemory') END AS request_memory,
       CASE WHEN regexp_full_match(CASE WHEN json_type(proc, '$.podContext.requestMemory') = 'VARCHAR' THEN json_extract_string(proc, '$.podContext.requestMemory') END, '[0-9]+M') THEN TRY_CAST(rtrim(CASE WHEN json_type(proc, '$.podContext.requestMemory') = 'VARCHAR' THEN json_extract_string(proc, '$.podContext.requestMemory') END, 'M') AS BIGINT)
            WHEN regexp_full_match(CASE WHEN json_type(proc, '$.podContext.requestMemory') = 'VARCHAR' THEN json_extract_string(proc, '$.podContext.requestMemory') END, '[0-9]+G') THEN TRY_CAST(rtrim(CASE WHEN json_type(proc, '$.podContext.requestMemory') = 'VARCHAR' THEN json_extract_string(proc, '$.podContext.requestMemory') END, 'G') AS BIGINT) * 1024 END AS memory_mb,
       CAST(length(CASE WHEN json_type(proc, '$.runtimeConfiguration.runtimeArguments') = 'VARCHAR' THEN json_extract_string(proc, '$.runtimeConfiguration.runtimeArguments') END) AS INTEGER) AS args_length
FROM p
