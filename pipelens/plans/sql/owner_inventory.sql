-- Jobs, SOX jobs, unhealthy jobs and projects per owner email.
WITH latest AS (
    SELECT * FROM detail_responses
    QUALIFY row_number() OVER (PARTITION BY pipeline_name ORDER BY fetched_at DESC, request_id DESC) = 1
),
u AS (
    SELECT pipeline_name, fetched_at, body FROM latest
    WHERE status_code < 400 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
o AS (
    SELECT lower(trim(CASE WHEN json_type(body, '$.ownerEmail') = 'VARCHAR' THEN json_extract_string(body, '$.ownerEmail') END)) AS owner_email, CASE WHEN json_type(body, '$.soxPipeline') = 'BOOLEAN' THEN CAST(json_extract(body, '$.soxPipeline') AS BOOLEAN) END AS sox, CASE WHEN json_type(body, '$.health') = 'VARCHAR' THEN json_extract_string(body, '$.health') END AS health,
           CASE WHEN json_type(body, '$.assetConfiguration.projectName') = 'VARCHAR' THEN json_extract_string(body, '$.assetConfiguration.projectName') END AS project FROM u
)
SELECT owner_email, CAST(count(*) AS BIGINT) AS n_jobs, CAST(count(*) FILTER (WHERE sox) AS BIGINT) AS n_sox,
       CAST(count(*) FILTER (WHERE health = 'UNHEALTHY') AS BIGINT) AS n_unhealthy,
       list_sort(list_distinct(list(project) FILTER (WHERE project IS NOT NULL))) AS projects
FROM o WHERE owner_email IS NOT NULL AND owner_email <> '' GROUP BY 1
