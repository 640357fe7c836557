WITH short AS (SELECT film_id FROM film WHERE length < 60)
SELECT 'film' AS table_name, film_id AS row_id, film_id FROM short
UNION ALL
SELECT 'inventory', inventory_id, film_id FROM inventory JOIN short USING (film_id)
UNION ALL
SELECT 'rental', rental_id, film_id
FROM rental JOIN inventory USING (inventory_id) JOIN short USING (film_id)
