-- The source counts as a put before all changes, and a delete as setting both columns to null.
WITH writes AS (
    SELECT inventory_id, ('-infinity'::TIMESTAMP, 0::BIGINT) AS instant, 'put' AS op,
           NULL::VARCHAR[] AS set_columns, store_id, film_id
    FROM inventory
    UNION ALL
    SELECT inventory_id, (changed_at, change_id), op, set_columns,
           if(op = 'delete', NULL, store_id), if(op = 'delete', NULL, film_id)
    FROM change_log
    WHERE table_name = 'inventory' AND op IN ('put', 'patch', 'delete') AND inventory_id IS NOT NULL
)
SELECT inventory_id,
       last(store_id ORDER BY instant)
           FILTER (op <> 'patch' OR list_contains(set_columns, 'store_id')) AS store_id,
       last(film_id ORDER BY instant)
           FILTER (op <> 'patch' OR list_contains(set_columns, 'film_id')) AS film_id
FROM writes
GROUP BY inventory_id
HAVING last(op ORDER BY instant) <> 'delete'
