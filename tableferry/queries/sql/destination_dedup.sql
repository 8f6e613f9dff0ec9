WITH justified AS (
    FROM destination_rows INTERSECT ALL FROM source_rows
)
SELECT * FROM justified
UNION ALL
(FROM destination_rows EXCEPT FROM source_rows)
