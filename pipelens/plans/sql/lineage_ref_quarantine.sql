-- Malformed dataset references by version, array and position.
WITH v AS (SELECT DISTINCT ON (pipeline_id, exported_at) * FROM pipeline_metadata),
refs AS (
SELECT pipeline_id, exported_at, 'inputs' AS array_name, CAST(i - 1 AS INTEGER) AS position, pipelineobservedlineageinputs[i] AS element
FROM v, range(1, coalesce(len(pipelineobservedlineageinputs), 0) + 1) t(i)
UNION ALL
SELECT pipeline_id, exported_at, 'observed_outputs' AS array_name, CAST(i - 1 AS INTEGER) AS position, pipelineobservedlineageoutputs[i] AS element
FROM v, range(1, coalesce(len(pipelineobservedlineageoutputs), 0) + 1) t(i)
UNION ALL
SELECT pipeline_id, exported_at, 'declared_outputs' AS array_name, CAST(i - 1 AS INTEGER) AS position, pipelinedeclaredlineageoutputs[i] AS element
FROM v, range(1, coalesce(len(pipelinedeclaredlineageoutputs), 0) + 1) t(i)
)
SELECT * FROM refs WHERE NOT coalesce(CASE WHEN json_valid(element) THEN json_type(element) = 'OBJECT' AND coalesce(json_type(element, '$.qualifiedName') = 'VARCHAR', false) ELSE false END, false)
