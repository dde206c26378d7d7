-- Edges found in only one of the two lineage sources.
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
csv AS (SELECT DISTINCT tgt AS table_name, src AS upstream_table_name FROM immediate_lineage WHERE tgt IS NOT NULL AND src IS NOT NULL)
SELECT table_name, upstream_table_name, 'metadata_only' AS side FROM (SELECT * FROM e EXCEPT SELECT * FROM csv)
UNION ALL
SELECT table_name, upstream_table_name, 'csv_only' AS side FROM (SELECT * FROM csv EXCEPT SELECT * FROM e)
