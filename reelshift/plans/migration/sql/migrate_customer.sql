SELECT customer_id, store_id, first_name, last_name, address_id, activebool FROM rental_customer
