WITH specs AS (
    SELECT * REPLACE (
            coalesce(nullif(src_account, ''), 'srcstorageaccount') AS src_account,
            coalesce(nullif(dst_account, ''), 'dststorageaccount') AS dst_account,
            coalesce(dst_path, src_path) AS dst_path),
        coalesce(src_container <> '' AND dst_container <> '' AND src_path <> ''
            AND coalesce(dst_path, src_path) <> '', false) AS accepted
    FROM transfer_specs
)
SELECT pair_id,
    'abfss://' || src_container || '@' || src_account || '.dfs.core.windows.net/' || src_path
        AS source_uri,
    'abfss://' || coalesce(dst_container, src_container) || '@' || dst_account
        || '.dfs.core.windows.net/' || dst_path AS destination_uri,
    accepted,
    CASE WHEN accepted THEN 'https://' || src_account || '.blob.core.windows.net/'
        || src_container || '/' || src_path END AS source_url,
    CASE WHEN accepted THEN 'https://' || dst_account || '.blob.core.windows.net/'
        || dst_container || '/' || dst_path || '/' END AS destination_url,
    CASE WHEN accepted THEN 'logs-' || src_container || '-' || replace(src_path, '/', '_') END
        AS log_prefix
FROM specs
