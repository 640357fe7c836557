SELECT title, count(*) AS rental_count
FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
WHERE title IS NOT NULL
GROUP BY title
