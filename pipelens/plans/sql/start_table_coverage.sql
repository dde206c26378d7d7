-- Status of each start row before a report run.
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
)
SELECT s.start_pos, s.root_table,
       CASE WHEN EXISTS (SELECT 1 FROM start_tables p WHERE p.root_table = s.root_table AND p.start_pos < s.start_pos) THEN 'duplicate'
            WHEN s.root_table IN (SELECT table_name FROM e) THEN 'has_lineage'
            WHEN s.root_table IN (SELECT upstream_table_name FROM e) THEN 'leaf'
            WHEN lower(s.root_table) IN (SELECT lower(table_name) FROM e UNION SELECT lower(upstream_table_name) FROM e) THEN 'case_only'
            ELSE 'unknown' END AS status
FROM start_tables s
