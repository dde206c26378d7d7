-- Tables written by two or more current pipelines.
WITH cur AS (SELECT * FROM pipeline_metadata QUALIFY row_number() OVER (PARTITION BY pipeline_id ORDER BY exported_at DESC) = 1),
t AS (SELECT pipeline_id, pipeline_name, CASE WHEN json_valid(pipelineobservedlineageoutputs[1]) THEN json_extract_string(pipelineobservedlineageoutputs[1], '$.qualifiedName') END AS table_name FROM cur)
SELECT table_name, CAST(count(DISTINCT pipeline_id) AS BIGINT) AS writers,
       list_sort(list_distinct(list(pipeline_name) FILTER (WHERE pipeline_name IS NOT NULL))) AS writer_names
FROM t WHERE table_name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT pipeline_id) >= 2
