SELECT pair_id,
    (SELECT count(*) FROM source_rows r WHERE r.pair_id = t.pair_id) AS source_count,
    (SELECT count(*) FROM destination_rows r WHERE r.pair_id = t.pair_id) AS destination_count,
    (SELECT count(*) FROM source_rows r WHERE r.pair_id = t.pair_id)
        = (SELECT count(*) FROM destination_rows r WHERE r.pair_id = t.pair_id) AS is_match
FROM transfer_specs t
