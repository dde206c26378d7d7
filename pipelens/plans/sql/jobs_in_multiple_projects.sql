-- Job names listed under two or more projects.
WITH pages AS (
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
SELECT pipeline_name, CAST(count(DISTINCT project_asset_id) AS BIGINT) AS n_projects, list_sort(list_distinct(list(project_asset_id))) AS project_asset_ids
FROM entries WHERE pipeline_name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT project_asset_id) >= 2
