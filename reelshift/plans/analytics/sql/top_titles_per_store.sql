SELECT store_id, (row_number() OVER chart)::INTEGER AS position,
       title, count(*) AS rental_count
FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
WHERE store_id IS NOT NULL AND title IS NOT NULL
GROUP BY store_id, title
WINDOW chart AS (PARTITION BY store_id ORDER BY count(*) DESC, title)
QUALIFY position <= 10
