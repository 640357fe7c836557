SELECT title, count(rental_id) AS rental_count,
       row_number() OVER (ORDER BY count(rental_id) DESC, title) AS position
FROM film LEFT JOIN inventory USING (film_id) LEFT JOIN rental USING (inventory_id)
WHERE title IS NOT NULL
GROUP BY title
