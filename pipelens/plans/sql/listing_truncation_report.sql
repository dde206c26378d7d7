-- Latest pages that do not show the project's whole list.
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
),
t AS (
    SELECT project_asset_id, environment, CAST(json_extract(body, '$.totalElements') AS BIGINT) AS total_elements,
           CAST(json_extract(body, '$.numberOfElements') AS BIGINT) AS number_of_elements,
           CAST(json_array_length(body, '$.content') AS INTEGER) AS content_size
    FROM pages
)
SELECT *, CAST(total_elements - content_size AS BIGINT) AS missing FROM t
WHERE total_elements > number_of_elements OR number_of_elements <> content_size
