-- Latest version of each pipeline.
WITH cur AS (SELECT * FROM pipeline_metadata QUALIFY row_number() OVER (PARTITION BY pipeline_id ORDER BY exported_at DESC) = 1)
SELECT pipeline_id, pipeline_name, pipelineobservedlineageinputs, pipelineobservedlineageoutputs, pipelinedeclaredlineageoutputs, exported_at FROM cur
