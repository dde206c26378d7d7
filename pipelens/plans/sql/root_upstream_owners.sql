-- Owner emails of the upstream tables of each start table.
WITH RECURSIVE m AS (
    SELECT * FROM pipeline_metadata
    WHERE pipelineobservedlineageoutputs IS NOT NULL OR pipelinedeclaredlineageoutputs IS NOT NULL
),
c AS (
    SELECT
        CASE WHEN json_valid(pipelineobservedlineageoutputs[1])
             THEN json_extract_string(pipelineobservedlineageoutputs[1], '$.qualifiedName') END AS table_name,
        unnest(pipelineobservedlineageinputs) AS input_ref
    FROM m
),
cand AS (
    SELECT table_name,
           CASE WHEN json_valid(input_ref) THEN json_extract_string(input_ref, '$.qualifiedName') END AS upstream_table_name
    FROM c
),
kept AS (
    SELECT table_name, upstream_table_name, lower(split_part(upstream_table_name, '.', 1)) AS upstream_namespace
    FROM cand
    WHERE table_name IS NOT NULL AND upstream_table_name IS NOT NULL AND table_name <> upstream_table_name
),
e AS (
    SELECT DISTINCT table_name, upstream_table_name FROM kept
    WHERE upstream_namespace NOT LIKE 'fin_sandbox%' AND upstream_namespace NOT LIKE 'fin_stg%'
),
latest AS (
    SELECT * FROM detail_responses
    QUALIFY row_number() OVER (PARTITION BY pipeline_name ORDER BY fetched_at DESC, request_id DESC) = 1
),
u AS MATERIALIZED (
    SELECT pipeline_name, fetched_at, body FROM latest
    WHERE status_code < 400 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
cur AS (SELECT * FROM pipeline_metadata QUALIFY row_number() OVER (PARTITION BY pipeline_id ORDER BY exported_at DESC) = 1),
own AS (
    SELECT DISTINCT c.table_name, c.pipeline_name, CASE WHEN json_type(u.body, '$.owner') = 'VARCHAR' THEN json_extract_string(u.body, '$.owner') END AS owner, CASE WHEN json_type(u.body, '$.ownerEmail') = 'VARCHAR' THEN json_extract_string(u.body, '$.ownerEmail') END AS owner_email,
           CASE WHEN json_type(u.body, '$.soxPipeline') = 'BOOLEAN' THEN CAST(json_extract(u.body, '$.soxPipeline') AS BOOLEAN) END AS sox
    FROM (SELECT pipeline_name, CASE WHEN json_valid(pipelineobservedlineageoutputs[1]) THEN json_extract_string(pipelineobservedlineageoutputs[1], '$.qualifiedName') END AS table_name FROM cur) c JOIN u USING (pipeline_name)
    WHERE c.table_name IS NOT NULL AND c.pipeline_name IS NOT NULL
),
walks(root_table, upstream_table, level) AS (
    SELECT r.root_table, e.upstream_table_name, 1
    FROM (SELECT DISTINCT root_table FROM start_tables) r JOIN e ON e.table_name = r.root_table
    UNION
    SELECT w.root_table, e.upstream_table_name, w.level + 1
    FROM walks w JOIN e ON e.table_name = w.upstream_table
    WHERE w.level < 10
),
closure AS (SELECT root_table, upstream_table, CAST(min(level) AS INTEGER) AS min_level FROM walks GROUP BY 1, 2)
SELECT c.root_table, o.owner_email, CAST(count(DISTINCT c.upstream_table) AS BIGINT) AS tables
FROM closure c JOIN own o ON o.table_name = c.upstream_table
WHERE o.owner_email IS NOT NULL GROUP BY 1, 2
