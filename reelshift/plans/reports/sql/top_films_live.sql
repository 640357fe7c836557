SELECT title, count(*) AS rental_count
FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
GROUP BY ALL
ORDER BY rental_count DESC, title NULLS LAST
LIMIT 10
