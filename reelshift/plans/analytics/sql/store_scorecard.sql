SELECT store_id,
       (SELECT count(*) FROM inventory WHERE store_id = s.store_id) AS copies,
       (SELECT count(DISTINCT film_id) FROM inventory WHERE store_id = s.store_id) AS films,
       (SELECT count(*) FROM staff WHERE store_id = s.store_id) AS staff_count,
       (SELECT count(*) FROM rental_customer WHERE store_id = s.store_id) AS customers,
       (SELECT count(*) FROM rental_customer WHERE store_id = s.store_id AND activebool)
           AS active_customers,
       (SELECT count(*) FROM rental JOIN inventory USING (inventory_id) WHERE store_id = s.store_id)
           AS rentals,
       (SELECT coalesce(sum(amount), 0)::DECIMAL(22, 2) FROM payment JOIN staff USING (staff_id)
        WHERE store_id = s.store_id) AS revenue
FROM store s
