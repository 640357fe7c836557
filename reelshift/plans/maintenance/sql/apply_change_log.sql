WITH changes AS (
    SELECT if(table_name = 'payment', 'payment_ledger', table_name) AS changed_table,
           CASE WHEN table_name = 'rental' AND op IN ('put', 'delete') THEN rental_id
                WHEN table_name = 'payment' AND op = 'put' THEN payment_id
                WHEN table_name = 'inventory' AND op IN ('put', 'patch', 'delete') THEN inventory_id
                WHEN table_name = 'address' AND op = 'patch' THEN address_id
                WHEN table_name = 'staff' AND op = 'patch' THEN staff_id
           END AS id,
           last(op ORDER BY changed_at, change_id) AS last_op
    FROM change_log
    WHERE id IS NOT NULL
    GROUP BY ALL
), stored (changed_table, id) AS (
    SELECT 'rental', rental_id FROM rental
    UNION ALL SELECT 'payment_ledger', payment_id FROM payment
    UNION ALL SELECT 'inventory', inventory_id FROM inventory
    UNION ALL SELECT 'address', address_id FROM address
    UNION ALL SELECT 'staff', staff_id FROM staff
), keys AS (
    SELECT changed_table AS table_name, stored.id AS stored_id, last_op
    FROM stored FULL JOIN changes USING (changed_table, id)
)
SELECT table_name, count(stored_id) AS rows_before,
       count(*) FILTER (last_op <> 'delete') AS keys_written,
       count(*) FILTER (last_op = 'delete') AS keys_deleted,
       keys_written + count(stored_id) FILTER (last_op IS NULL) AS rows_after
FROM unnest(['rental', 'payment_ledger', 'inventory', 'address', 'staff']) AS names (table_name)
LEFT JOIN keys USING (table_name)
GROUP BY table_name
