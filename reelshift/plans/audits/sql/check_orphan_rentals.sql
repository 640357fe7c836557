SELECT rental_id, inventory_id, NULL::BIGINT AS film_id, 'missing_copy' AS reason
FROM rental ANTI JOIN inventory USING (inventory_id)
WHERE inventory_id IS NOT NULL
UNION ALL
SELECT rental_id, inventory_id, film_id, 'missing_film'
FROM rental JOIN inventory USING (inventory_id) ANTI JOIN film USING (film_id)
WHERE film_id IS NOT NULL
