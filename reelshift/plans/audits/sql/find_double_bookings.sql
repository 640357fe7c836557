SELECT rental_id, inventory_id, customer_id, rental_date,
       min(rental_id) OVER (PARTITION BY inventory_id, customer_id, rental_date) AS first_id
FROM rental
WHERE inventory_id IS NOT NULL AND customer_id IS NOT NULL AND rental_date IS NOT NULL
QUALIFY rental_id > first_id
