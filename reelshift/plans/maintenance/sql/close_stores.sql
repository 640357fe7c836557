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
), doomed (child, child_id) AS (
    SELECT 'store', store_id FROM store
    WHERE store_id IN (SELECT store_id FROM change_log WHERE table_name = 'store' AND op = 'delete')
    UNION
    SELECT l.child, l.child_id FROM doomed d JOIN links l ON parent = d.child AND parent_id = d.child_id
), existing (parent, parent_id, found) AS (
    SELECT DISTINCT child, child_id, true FROM links
)
-- References are judged against the tables before the closure, since it must break none.
SELECT child AS table_name, child_id AS row_id,
       count(parent_id) FILTER (found IS NULL)::INTEGER AS broken_references
FROM links ANTI JOIN doomed USING (child, child_id) LEFT JOIN existing USING (parent, parent_id)
GROUP BY child, child_id
