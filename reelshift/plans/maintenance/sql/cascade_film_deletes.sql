WITH withdrawn AS (
    SELECT film_id FROM film
    WHERE film_id IN (SELECT film_id FROM change_log WHERE table_name = 'film' AND op = 'delete')
)
SELECT rental_id, inventory_id, customer_id, staff_id
FROM rental
ANTI JOIN (SELECT inventory_id FROM inventory JOIN withdrawn USING (film_id)) USING (inventory_id)
