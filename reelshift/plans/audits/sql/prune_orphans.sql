WITH RECURSIVE links (child, child_id, parent, parent_id) AS (
    SELECT 'rental', rental_id, 'inventory', inventory_id FROM rental
    UNION ALL SELECT 'rental', rental_id, 'rental_customer', customer_id FROM rental
    UNION ALL SELECT 'rental', rental_id, 'staff', staff_id FROM rental
    UNION ALL SELECT 'payment', payment_id, 'rental_customer', customer_id FROM payment
    UNION ALL SELECT 'payment', payment_id, 'staff', staff_id FROM payment
    UNION ALL SELECT 'inventory', inventory_id, 'store', store_id FROM inventory
    UNION ALL SELECT 'inventory', inventory_id, 'film', film_id FROM inventory
    UNION ALL SELECT 'rental_customer', customer_id, 'store', store_id FROM rental_customer
    UNION ALL SELECT 'rental_customer', customer_id, 'address', address_id FROM rental_customer
    UNION ALL SELECT 'staff', staff_id, 'store', store_id FROM staff
    UNION ALL SELECT 'store', store_id, 'staff', manager_staff_id FROM store
    UNION ALL SELECT 'store', store_id, 'address', address_id FROM store
    UNION ALL SELECT 'address', address_id, 'city', city_id FROM address
), existing (parent, parent_id) AS (
    SELECT 'city', city_id FROM city
    UNION ALL SELECT 'film', film_id FROM film
    UNION ALL SELECT 'address', address_id FROM address
    UNION ALL SELECT 'store', store_id FROM store
    UNION ALL SELECT 'staff', staff_id FROM staff
    UNION ALL SELECT 'rental_customer', customer_id FROM rental_customer
    UNION ALL SELECT 'inventory', inventory_id FROM inventory
), removed (table_name, row_id, removed_in_round) USING KEY (table_name, row_id) AS (
    SELECT DISTINCT child, child_id, 1
    FROM links ANTI JOIN existing USING (parent, parent_id)
    WHERE parent_id IS NOT NULL
    UNION ALL
    SELECT DISTINCT child, child_id, r.removed_in_round + 1
    FROM removed r
    JOIN links ON parent = r.table_name AND parent_id = r.row_id
    ANTI JOIN recurring.removed seen ON seen.table_name = child AND seen.row_id = child_id
)
SELECT * FROM removed
