SELECT payment_id, customer_id, staff_id, amount::VARCHAR::FLOAT AS amount FROM payment
