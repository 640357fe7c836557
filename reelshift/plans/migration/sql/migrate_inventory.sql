SELECT inventory_id, store_id, film_id FROM inventory
