-- Configs naming no collection, or one that does not resolve to an asset id.
WITH latest AS (
    SELECT * FROM detail_responses
    QUALIFY row_number() OVER (PARTITION BY pipeline_name ORDER BY fetched_at DESC, request_id DESC) = 1
),
u AS (
    SELECT pipeline_name, fetched_at, body FROM latest
    WHERE status_code < 400 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
coll AS (
    SELECT collection_name, json_extract_string(body, '$.assetConfiguration.assetId') AS collection_asset_id FROM collection_responses
    WHERE status_code < 400 AND json_valid(body)
    QUALIFY row_number() OVER (PARTITION BY collection_name ORDER BY fetched_at DESC, request_id DESC) = 1
),
c AS (SELECT pipeline_name, CASE WHEN json_type(body, '$.collectionConfiguration.collectionName') = 'VARCHAR' THEN json_extract_string(body, '$.collectionConfiguration.collectionName') END AS collection_name FROM u),
r AS (
    SELECT c.pipeline_name, c.collection_name,
           CASE WHEN c.collection_name IS NULL OR c.collection_name = '' THEN 'no_name'
                WHEN NOT EXISTS (SELECT 1 FROM coll WHERE coll.collection_name = c.collection_name) THEN 'no_collection'
                WHEN (SELECT collection_asset_id FROM coll WHERE coll.collection_name = c.collection_name) IS NULL THEN 'no_asset_id' END AS problem
    FROM c
)
SELECT * FROM r WHERE problem IS NOT NULL
