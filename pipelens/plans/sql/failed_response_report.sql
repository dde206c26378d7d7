-- Failed responses per endpoint and status, and keys whose latest response has that status.
WITH r AS (
    SELECT 'project' AS source, * FROM (SELECT request_id, status_code, fetched_at, to_json({k: page_number}) AS k FROM project_responses)
    UNION ALL SELECT 'page' AS source, * FROM (SELECT request_id, status_code, fetched_at, to_json({k: [project_asset_id, environment]}) AS k FROM page_responses)
    UNION ALL SELECT 'detail' AS source, * FROM (SELECT request_id, status_code, fetched_at, to_json({k: pipeline_name}) AS k FROM detail_responses)
    UNION ALL SELECT 'collection' AS source, * FROM (SELECT request_id, status_code, fetched_at, to_json({k: collection_name}) AS k FROM collection_responses)
),
lastr AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY source, k ORDER BY fetched_at DESC, request_id DESC) = 1),
f AS (SELECT source, status_code, count(DISTINCT request_id) AS responses FROM r WHERE status_code >= 400 GROUP BY 1, 2)
SELECT f.source, CAST(f.status_code AS INTEGER) AS status_code, CAST(f.responses AS BIGINT) AS responses,
       CAST((SELECT count(*) FROM lastr WHERE lastr.source = f.source AND lastr.status_code = f.status_code) AS BIGINT) AS latest_failing
FROM f
