WITH RECURSIVE specs AS (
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
), touches AS (
    SELECT w.pair_id AS a, o.pair_id AS b
    FROM routes w
    JOIN (SELECT pair_id, unnest([src, dst]) AS root FROM routes) o
        ON starts_with(w.dst || '/', o.root || '/') OR starts_with(o.root || '/', w.dst || '/')
), links AS (
    SELECT unnest([a, b]) AS one, unnest([b, a]) AS other FROM touches
), reaches AS (
    SELECT pair_id, pair_id AS member FROM routes
    UNION
    SELECT pair_id, other FROM reaches JOIN links ON one = member
), members AS (
    SELECT pair_id, min(member) AS group_id FROM reaches GROUP BY pair_id
)
SELECT pair_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    count(DISTINCT wave_id) OVER (PARTITION BY group_id) AS n_waves
FROM members JOIN routes USING (pair_id)
