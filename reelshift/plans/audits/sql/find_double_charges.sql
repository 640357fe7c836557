SELECT payment_id, customer_id, amount, payment_date,
       min(payment_id) OVER (PARTITION BY customer_id, amount, payment_date) AS first_id
FROM payment
WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND payment_date IS NOT NULL
QUALIFY payment_id > first_id
