SELECT payment_id, customer_id, staff_id, amount FROM payment
