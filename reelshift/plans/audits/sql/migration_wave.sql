WITH RECURSIVE links (child, child_id, parent, parent_id) AS (
    SELECT 'rental', rental_id, 'inventory', inventory_id FROM rental
    UNION ALL SELECT 'rental', rental_id, 'rental_customer', customer_id FROM rental
    UNION ALL SELECT 'rental', rental_id, 'staff', staff_id FROM rental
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
), local_stores AS (
    SELECT store_id FROM store JOIN address USING (address_id) JOIN city USING (city_id)
    WHERE country = 'Orvanthia'
), starts (table_name, row_id) AS (
    SELECT 'store', store_id FROM local_stores
    UNION ALL
    SELECT 'inventory', inventory_id FROM inventory JOIN local_stores USING (store_id)
    UNION ALL
    SELECT 'rental', rental_id
    FROM rental JOIN inventory USING (inventory_id) JOIN local_stores USING (store_id)
), wave (table_name, row_id) AS (
    SELECT * FROM starts
    UNION
    SELECT parent, parent_id
    FROM wave JOIN links ON child = table_name AND child_id = row_id
    JOIN existing USING (parent, parent_id)
)
SELECT table_name, row_id, starts.row_id IS NOT NULL AS starting
FROM wave LEFT JOIN starts USING (table_name, row_id)
