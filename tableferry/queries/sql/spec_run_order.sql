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
), feeds AS (
    SELECT w.pair_id AS writer, r.pair_id AS reader
    FROM routes w
    JOIN routes r ON w.pair_id <> r.pair_id
        AND (starts_with(w.dst || '/', r.src || '/') OR starts_with(r.src || '/', w.dst || '/'))
), reaches AS (
    SELECT writer, reader FROM feeds
    UNION
    SELECT r.writer, f.reader FROM reaches r JOIN feeds f ON f.writer = r.reader
), stuck AS (
    SELECT reader FROM reaches WHERE writer IN (SELECT writer FROM reaches WHERE writer = reader)
), walks AS (
    SELECT pair_id, 0 AS steps FROM routes WHERE pair_id NOT IN (FROM stuck)
    UNION
    SELECT reader, steps + 1 FROM walks JOIN feeds ON writer = pair_id
    WHERE reader NOT IN (FROM stuck)
)
SELECT pair_id, (SELECT count(*) FROM feeds WHERE reader = r.pair_id) AS n_feeders,
    (SELECT max(steps) FROM walks w WHERE w.pair_id = r.pair_id) AS stage,
    pair_id IN (FROM stuck) AS blocked
FROM routes r
