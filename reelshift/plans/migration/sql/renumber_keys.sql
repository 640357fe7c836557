WITH id_lists (table_name, numberings, ids) AS (
    SELECT 'rental', ['rental', 'inventory', 'customer', 'staff'],
           [rental_id, inventory_id, customer_id, staff_id] FROM rental
    UNION ALL
    SELECT 'payment', ['payment', 'customer', 'staff'], [payment_id, customer_id, staff_id] FROM payment
    UNION ALL
    SELECT 'inventory', ['inventory', 'store', 'film'], [inventory_id, store_id, film_id] FROM inventory
    UNION ALL
    SELECT 'rental_customer', ['customer', 'store', 'address'], [customer_id, store_id, address_id]
    FROM rental_customer
    UNION ALL SELECT 'staff', ['staff', 'store'], [staff_id, store_id] FROM staff
    UNION ALL
    SELECT 'store', ['store', 'staff', 'address'], [store_id, manager_staff_id, address_id] FROM store
    UNION ALL SELECT 'address', ['address', 'city'], [address_id, city_id] FROM address
    UNION ALL SELECT 'city', ['city', 'country'], [city_id, country_id] FROM city
    UNION ALL SELECT 'film', ['film', 'language'], [film_id, language_id] FROM film
    UNION ALL SELECT 'actor', ['actor'], [actor_id] FROM actor
    UNION ALL SELECT 'film_actor', ['actor', 'film'], [actor_id, film_id] FROM film_actor
), cells AS (
    SELECT table_name, ids[1] AS old_id, unnest(numberings) AS numbering, unnest(ids) AS id,
           generate_subscripts(ids, 1) AS place
    FROM id_lists
), renumbered AS (
    SELECT *, if(id IS NULL, NULL, dense_rank() OVER (PARTITION BY numbering ORDER BY id NULLS LAST))
              ::INTEGER AS number
    FROM cells
)
SELECT table_name, old_id, list(number ORDER BY place)[1] AS new_id,
       list(number ORDER BY place)[2:] AS new_references
FROM renumbered
WHERE table_name <> 'film_actor'
GROUP BY table_name, old_id
