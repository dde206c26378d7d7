-- Distinct listed jobs per project and environment.
WITH projects AS (
    SELECT DISTINCT p.name AS project_name, p.assetId AS project_asset_id, p.gitOrg AS git_org
    FROM (
        SELECT unnest(from_json(body, '[{"name": "VARCHAR", "assetId": "VARCHAR", "gitOrg": "VARCHAR"}]')) AS p
        FROM project_responses
        WHERE status_code < 400 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
    )
    WHERE p.name IS NOT NULL AND p.assetId IS NOT NULL
),
pages AS (
    SELECT project_asset_id, environment, body FROM page_responses
    WHERE status_code < 400 AND json_valid(body)
    QUALIFY row_number() OVER (PARTITION BY project_asset_id, environment ORDER BY fetched_at DESC, request_id DESC) = 1
),
entries AS (
    SELECT project_asset_id, environment, CAST(i - 1 AS INTEGER) AS pos,
           json_extract_string(body, '$.content[' || (i - 1) || '].pipelineName') AS pipeline_name,
           CAST(json_extract(body, '$.numberOfElements') AS BIGINT) AS number_of_elements
    FROM pages, range(1, CAST(coalesce(json_array_length(body, '$.content'), 0) AS BIGINT) + 1) t(i)
)
SELECT p.project_name, p.project_asset_id, p.git_org,
       CAST(count(DISTINCT e.pipeline_name) FILTER (WHERE e.environment = 'PRD') AS BIGINT) AS n_prd,
       CAST(count(DISTINCT e.pipeline_name) FILTER (WHERE e.environment = 'DEV') AS BIGINT) AS n_dev,
       CAST(count(DISTINCT e.pipeline_name) FILTER (WHERE e.environment = 'QAL') AS BIGINT) AS n_qal
FROM projects p LEFT JOIN entries e ON e.project_asset_id = p.project_asset_id
GROUP BY 1, 2, 3
