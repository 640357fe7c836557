SELECT customer_id,
       row_number() OVER (
           PARTITION BY customer_id ORDER BY rental_date DESC NULLS LAST, rental_id DESC
       ) AS position,
       rental_id, rental_date, store_id, film_id, title
FROM rental LEFT JOIN inventory USING (inventory_id) LEFT JOIN film USING (film_id)
WHERE customer_id IS NOT NULL
