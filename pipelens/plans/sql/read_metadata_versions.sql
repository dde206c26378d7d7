-- One summary row per stored metadata version.
WITH v AS (SELECT DISTINCT ON (pipeline_id, exported_at) * FROM pipeline_metadata)
SELECT pipeline_id, exported_at, pipeline_name, CASE WHEN json_valid(pipelineobservedlineageoutputs[1]) THEN json_extract_string(pipelineobservedlineageoutputs[1], '$.qualifiedName') END AS target,
       CAST(len(pipelineobservedlineageinputs) AS INTEGER) AS n_inputs,
       CAST(coalesce(len(list_filter(pipelineobservedlineageinputs, lambda x: NOT coalesce((CASE WHEN json_valid(x) THEN json_type(x) = 'OBJECT' AND coalesce(json_type(x, '$.qualifiedName') = 'VARCHAR', false) ELSE false END), false))), 0) + coalesce(len(list_filter(pipelineobservedlineageoutputs, lambda x: NOT coalesce((CASE WHEN json_valid(x) THEN json_type(x) = 'OBJECT' AND coalesce(json_type(x, '$.qualifiedName') = 'VARCHAR', false) ELSE false END), false))), 0) + coalesce(len(list_filter(pipelinedeclaredlineageoutputs, lambda x: NOT coalesce((CASE WHEN json_valid(x) THEN json_type(x) = 'OBJECT' AND coalesce(json_type(x, '$.qualifiedName') = 'VARCHAR', false) ELSE false END), false))), 0) AS INTEGER) AS n_bad_refs,
       pipelineobservedlineageoutputs IS NOT NULL OR pipelinedeclaredlineageoutputs IS NOT NULL AS has_outputs
FROM v
