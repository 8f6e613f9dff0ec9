WITH specs AS (
    SELECT * REPLACE (
        coalesce(nullif(src_account, ''), 'srcstorageaccount') AS src_account,
        coalesce(nullif(dst_account, ''), 'dststorageaccount') AS dst_account,
        coalesce(dst_path, src_path) AS dst_path)
    FROM folder_specs
), routes AS (
    SELECT pair_id, wave_id,
        rtrim(src_account || '/' || src_container || '/' || src_path, '/') AS src,
        rtrim(dst_account || '/' || dst_container || '/' || dst_path, '/') AS dst
    FROM specs
    WHERE src_container <> '' AND dst_container <> '' AND src_path <> '' AND dst_path <> ''
)
SELECT regexp_replace(location, '/[^/]*$', '') AS folder, count(*) AS n_files,
    sum(octet_length(content))::BIGINT AS n_bytes, max(mtime) AS newest_mtime
FROM stored_files
WHERE EXISTS (FROM specs WHERE starts_with(location, src_account || '/' || src_container || '/'))
    AND NOT EXISTS (
        FROM routes WHERE starts_with(location, src || '/') OR starts_with(location, dst || '/'))
GROUP BY folder
