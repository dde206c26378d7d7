-- Repeated landings and re-fetched request keys per response table.
WITH r AS (
    SELECT 'project' AS source, * FROM (SELECT request_id, status_code, fetched_at, to_json({k: page_number}) AS k FROM project_responses)
    UNION ALL SELECT 'page' AS source, * FROM (SELECT request_id, status_code, fetched_at, to_json({k: [project_asset_id, environment]}) AS k FROM page_responses)
    UNION ALL SELECT 'detail' AS source, * FROM (SELECT request_id, status_code, fetched_at, to_json({k: pipeline_name}) AS k FROM detail_responses)
    UNION ALL SELECT 'collection' AS source, * FROM (SELECT request_id, status_code, fetched_at, to_json({k: collection_name}) AS k FROM collection_responses)
),
k AS (SELECT source, k, count(DISTINCT request_id) AS n FROM r GROUP BY 1, 2)
SELECT source, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT request_id) AS BIGINT) AS distinct_requests,
       CAST(count(*) - count(DISTINCT request_id) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM k WHERE k.source = r.source AND n >= 2) AS BIGINT) AS refetched_keys
FROM r GROUP BY source
