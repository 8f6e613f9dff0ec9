WITH files AS (
    SELECT pair_id, rel_path, s.length AS source_length, d.length AS destination_length,
        s.mtime > d.mtime AS due,
        lower(nullif(s.content_md5, '')) = lower(nullif(d.content_md5, '')) AS same_digest
    FROM source_manifest s JOIN destination_manifest d USING (pair_id, rel_path)
)
SELECT pair_id, rel_path,
    CASE WHEN NOT due AND source_length <> destination_length THEN 'skipped_length_differs'
        WHEN NOT due AND NOT same_digest THEN 'skipped_digest_differs'
        WHEN due AND source_length = destination_length AND same_digest THEN 'needless_copy'
    END AS finding,
    source_length, destination_length
FROM files
WHERE finding IS NOT NULL
