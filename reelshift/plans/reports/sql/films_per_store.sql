SELECT store_id, count(DISTINCT film_id) AS film_count FROM inventory GROUP BY ALL
