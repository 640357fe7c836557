WITH keys (table_name, id) AS (
    SELECT 'film', film_id::VARCHAR FROM film
    UNION ALL SELECT 'inventory', inventory_id::VARCHAR FROM inventory
    UNION ALL SELECT 'rental', rental_id::VARCHAR FROM rental
    UNION ALL SELECT 'film_actor', actor_id || ' ' || film_id FROM film_actor
    UNION ALL SELECT 'actor', actor_id::VARCHAR FROM actor
    UNION ALL SELECT 'staff', staff_id::VARCHAR FROM staff
    UNION ALL SELECT 'payment', payment_id::VARCHAR FROM payment
    UNION ALL SELECT 'rental_customer', customer_id::VARCHAR FROM rental_customer
    UNION ALL SELECT 'city', city_id::VARCHAR FROM city
    UNION ALL SELECT 'address', address_id::VARCHAR FROM address
    UNION ALL SELECT 'store', store_id::VARCHAR FROM store
    UNION ALL SELECT 'change_log', change_id::VARCHAR FROM change_log
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, id) AS occurrence FROM keys
)
SELECT table_name, count(occurrence) AS row_count, row_count - count(id) AS null_keys,
       count(id) FILTER (occurrence = 2) AS repeated_keys,
       count(id) FILTER (occurrence > 1) AS surplus_rows
FROM unnest(['film', 'inventory', 'rental', 'film_actor', 'actor', 'staff', 'payment',
             'rental_customer', 'city', 'address', 'store', 'change_log']) AS names (table_name)
LEFT JOIN numbered USING (table_name)
GROUP BY table_name
