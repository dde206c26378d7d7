-- Landed lineage-tool edges with the first issue of each row.
SELECT tgt AS table_name, src AS upstream_table_name,
       CASE WHEN tgt IS NULL OR src IS NULL OR tgt = '' OR src = '' THEN 'null_name'
            WHEN regexp_matches(tgt, '^\s|\s$') OR regexp_matches(src, '^\s|\s$') THEN 'padded'
            WHEN NOT contains(tgt, '.') OR NOT contains(src, '.') THEN 'no_namespace'
            WHEN tgt = src THEN 'self_loop'
       END AS issue
FROM immediate_lineage
