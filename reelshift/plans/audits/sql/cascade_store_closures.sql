WITH RECURSIVE links (child, child_id, parent, parent_id) AS (
    SELECT 'rental', rental_id, 'inventory', inventory_id FROM rental
    UNION ALL SELECT 'rental', rental_id, 'rental_customer', customer_id FROM rental
    UNION ALL SELECT 'rental', rental_id, 'staff', staff_id FROM rental
    UNION ALL SELECT 'payment', payment_id, 'rental_customer', customer_id FROM payment
    UNION ALL SELECT 'payment', payment_id, 'staff', staff_id FROM payment
    UNION ALL SELECT 'inventory', inventory_id, 'store', store_id FROM inventory
    UNION ALL SELECT 'rental_customer', customer_id, 'store', store_id FROM rental_customer
    UNION ALL SELECT 'staff', staff_id, 'store', store_id FROM staff
    UNION ALL SELECT 'store', store_id, 'staff', manager_staff_id FROM store
), doomed (table_name, row_id, depth) USING KEY (table_name, row_id) AS (
    SELECT 'store', store_id, 0 FROM store
    WHERE store_id IN (SELECT store_id FROM change_log WHERE table_name = 'store' AND op = 'delete')
    UNION ALL
    SELECT DISTINCT child, child_id, d.depth + 1
    FROM doomed d
    JOIN links ON parent = d.table_name AND parent_id = d.row_id
    ANTI JOIN recurring.doomed seen ON seen.table_name = child AND seen.row_id = child_id
)
SELECT * FROM doomed
