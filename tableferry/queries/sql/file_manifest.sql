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
), roots AS (
    SELECT pair_id, unnest(['source', 'destination']) AS side, unnest([src, dst]) AS root FROM routes
)
SELECT pair_id, side, substr(location, length(root) + 2) AS rel_path,
    octet_length(content) AS length, date_trunc('second', mtime) AS mtime
FROM roots JOIN stored_files ON starts_with(location, root || '/')
