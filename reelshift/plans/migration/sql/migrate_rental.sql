SELECT rental_id, inventory_id, customer_id, staff_id FROM rental
