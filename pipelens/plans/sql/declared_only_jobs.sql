-- Versions with outputs declared but none observed.
WITH v AS (SELECT DISTINCT ON (pipeline_id, exported_at) * FROM pipeline_metadata)
SELECT pipeline_id, exported_at, pipeline_name,
       CASE WHEN json_valid(pipelinedeclaredlineageoutputs[1]) THEN json_extract_string(pipelinedeclaredlineageoutputs[1], '$.qualifiedName') END AS declared_target
FROM v
WHERE (pipelineobservedlineageoutputs IS NOT NULL OR pipelinedeclaredlineageoutputs IS NOT NULL)
  AND (pipelineobservedlineageoutputs IS NULL OR len(pipelineobservedlineageoutputs) = 0)
