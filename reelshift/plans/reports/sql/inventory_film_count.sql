SELECT count(*) AS copies FROM inventory WHERE film_id IS NOT NULL
