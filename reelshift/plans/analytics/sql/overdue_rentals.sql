SELECT rental_id, customer_id, store_id, title,
       rental_date::DATE + rental_duration AS due_date,
       DATE '2025-01-01' - due_date AS days_overdue
FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
WHERE (return_date IS NULL OR return_date::DATE >= DATE '2025-01-01')
  AND rental_duration >= 0 AND due_date < DATE '2025-01-01'
