-- Owner of each table from the latest usable config of the job that writes it.
WITH latest AS (
    SELECT * FROM detail_responses
    QUALIFY row_number() OVER (PARTITION BY pipeline_name ORDER BY fetched_at DESC, request_id DESC) = 1
),
u AS (
    SELECT pipeline_name, fetched_at, body FROM latest
    WHERE status_code < 400 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
cur AS (SELECT * FROM pipeline_metadata QUALIFY row_number() OVER (PARTITION BY pipeline_id ORDER BY exported_at DESC) = 1),
own AS (
    SELECT DISTINCT c.table_name, c.pipeline_name, CASE WHEN json_type(u.body, '$.owner') = 'VARCHAR' THEN json_extract_string(u.body, '$.owner') END AS owner, CASE WHEN json_type(u.body, '$.ownerEmail') = 'VARCHAR' THEN json_extract_string(u.body, '$.ownerEmail') END AS owner_email,
           CASE WHEN json_type(u.body, '$.soxPipeline') = 'BOOLEAN' THEN CAST(json_extract(u.body, '$.soxPipeline') AS BOOLEAN) END AS sox
    FROM (SELECT pipeline_name, CASE WHEN json_valid(pipelineobservedlineageoutputs[1]) THEN json_extract_string(pipelineobservedlineageoutputs[1], '$.qualifiedName') END AS table_name FROM cur) c JOIN u USING (pipeline_name)
    WHERE c.table_name IS NOT NULL AND c.pipeline_name IS NOT NULL
)
SELECT table_name, pipeline_name, owner, owner_email FROM own
