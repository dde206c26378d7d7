-- Listed jobs that get no file, with the reason.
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
),
kept AS (SELECT DISTINCT project_name, project_asset_id FROM projects WHERE git_org = 'data-fin'),
listed AS (
    SELECT k.project_name, min(k.project_asset_id) AS project_asset_id, e.pipeline_name
    FROM entries e JOIN kept k USING (project_asset_id)
    WHERE e.environment = 'PRD' AND e.number_of_elements > 0 AND e.pos < 1500 AND e.pipeline_name IS NOT NULL
    GROUP BY 1, 3
),
dl AS (
    SELECT * FROM detail_responses
    QUALIFY row_number() OVER (PARTITION BY pipeline_name ORDER BY fetched_at DESC, request_id DESC) = 1
),
ev AS (
    SELECT l.project_name, l.pipeline_name, d.status_code, d.body,
           CASE WHEN l.project_name IN ('', '.', '..') OR contains(l.project_name, '/') OR contains(l.project_name, '\')
                  OR l.pipeline_name IN ('', '.', '..') OR contains(l.pipeline_name, '/') OR contains(l.pipeline_name, '\') THEN 'unsafe_name'
                WHEN d.pipeline_name IS NULL THEN 'missing_detail'
                WHEN d.status_code >= 400 THEN 'bad_status'
                WHEN NOT json_valid(d.body) THEN 'invalid_json' END AS reason
    FROM listed l LEFT JOIN dl d USING (pipeline_name)
)
SELECT project_name, pipeline_name, CAST(status_code AS INTEGER) AS status_code, reason FROM ev WHERE reason IS NOT NULL
