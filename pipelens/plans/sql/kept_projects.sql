-- Projects of the data-fin organisation.
WITH projects AS (
    SELECT DISTINCT p.name AS project_name, p.assetId AS project_asset_id, p.gitOrg AS git_org
    FROM (
        SELECT unnest(from_json(body, '[{"name": "VARCHAR", "assetId": "VARCHAR", "gitOrg": "VARCHAR"}]')) AS p
        FROM project_responses
        WHERE status_code < 400 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
    )
    WHERE p.name IS NOT NULL AND p.assetId IS NOT NULL
)
SELECT DISTINCT project_name, project_asset_id FROM projects WHERE git_org = 'data-fin'
