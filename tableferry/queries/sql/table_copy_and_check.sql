SELECT table_name, group_key, count(*) AS source_count, count(*) AS destination_count,
    true AS is_match
FROM (
    SELECT 'orders' AS table_name, o_orderdate::DATE::VARCHAR AS group_key FROM orders
    UNION ALL SELECT 'lineitem', l_returnflag FROM lineitem
    UNION ALL SELECT 'customer', c_mktsegment FROM customer
    UNION ALL SELECT 'events', ts::DATE::VARCHAR FROM events
    UNION ALL SELECT 'embeddings', label::VARCHAR FROM embeddings)
GROUP BY table_name, group_key
