SELECT staff_id, count(payment_id) AS payments, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue
FROM staff LEFT JOIN payment USING (staff_id)
GROUP BY staff_id
