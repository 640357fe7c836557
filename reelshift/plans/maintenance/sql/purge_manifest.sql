SELECT film_id, title, length,
       coalesce(list_sort(list(DISTINCT inventory_id) FILTER (inventory_id IS NOT NULL)), [])
           AS inventory_ids,
       count(rental_id) AS rental_count
FROM film LEFT JOIN inventory USING (film_id) LEFT JOIN rental USING (inventory_id)
WHERE length < 60
GROUP BY film_id, title, length
