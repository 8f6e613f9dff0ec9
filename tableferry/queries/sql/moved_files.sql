SELECT m.pair_id, m.rel_path, m.length, min(e.rel_path) AS found_at, count(*) AS n_candidates
FROM (FROM source_manifest ANTI JOIN destination_manifest USING (pair_id, rel_path)) m
JOIN (FROM destination_manifest ANTI JOIN source_manifest USING (pair_id, rel_path)) e
    ON m.pair_id = e.pair_id AND m.length = e.length AND lower(m.content_md5) = lower(e.content_md5)
WHERE m.length > 0 AND m.content_md5 <> ''
GROUP BY ALL
