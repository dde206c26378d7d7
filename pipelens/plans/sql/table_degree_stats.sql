-- Direct upstreams and direct dependents of every table.
WITH m AS (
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
v AS (SELECT table_name AS name FROM e UNION SELECT upstream_table_name FROM e)
SELECT v.name AS table_name,
       CAST((SELECT count(*) FROM e WHERE e.table_name = v.name) AS BIGINT) AS n_upstreams,
       CAST((SELECT count(*) FROM e WHERE e.upstream_table_name = v.name) AS BIGINT) AS n_dependents
FROM v
