-- Fetch instants as file-name labels in India Standard Time.
SELECT DISTINCT request_id, fetched_at, strftime(timezone('Asia/Kolkata', fetched_at), '%Y_%m_%d_%H_%M_%S') AS run_label
FROM detail_responses
