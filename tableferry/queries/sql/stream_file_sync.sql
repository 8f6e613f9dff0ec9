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
), offers AS (
    SELECT dst || substr(location, length(src) + 1) AS target, stored_files.*
    FROM routes JOIN stored_files ON starts_with(location, src || '/')
    QUALIFY row_number() OVER (PARTITION BY target ORDER BY mtime DESC, location) = 1
)
SELECT target AS location, offers.location AS source_location, octet_length(content) AS length,
    md5(content) AS content_md5
FROM offers
