-- Jobs listed but never fetched, and fetched but not listed.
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
l AS (SELECT DISTINCT pipeline_name FROM entries WHERE pipeline_name IS NOT NULL),
f AS (SELECT DISTINCT pipeline_name FROM detail_responses)
SELECT pipeline_name, 'listed_not_fetched' AS state FROM (SELECT * FROM l EXCEPT SELECT * FROM f)
UNION ALL
SELECT pipeline_name, 'fetched_not_listed' FROM (SELECT * FROM f EXCEPT SELECT * FROM l)
