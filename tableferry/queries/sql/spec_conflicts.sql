WITH specs AS (
    SELECT * REPLACE (
        coalesce(nullif(src_account, ''), 'srcstorageaccount') AS src_account,
        coalesce(nullif(dst_account, ''), 'dststorageaccount') AS dst_account,
        coalesce(dst_path, src_path) AS dst_path)
    FROM transfer_specs
), routes AS (
    SELECT pair_id, wave_id,
        rtrim(src_account || '/' || src_container || '/' || src_path, '/') AS src,
        rtrim(dst_account || '/' || dst_container || '/' || dst_path, '/') AS dst
    FROM specs
    WHERE src_container <> '' AND dst_container <> '' AND src_path <> '' AND dst_path <> ''
)
SELECT a.pair_id, b.pair_id AS other_pair_id,
    CASE WHEN a.dst <> b.dst THEN 'nested' WHEN a.src = b.src THEN 'repeated'
        ELSE 'same_destination' END AS kind,
    if(length(a.dst) > length(b.dst), a.dst, b.dst) AS shared_root
FROM routes a
JOIN routes b ON a.pair_id < b.pair_id
    AND (starts_with(a.dst || '/', b.dst || '/') OR starts_with(b.dst || '/', a.dst || '/'))
