SELECT concat(first_name, ' ', last_name) AS name, sum(amount)::DECIMAL(22, 2) AS revenue
FROM staff LEFT JOIN payment USING (staff_id)
GROUP BY ALL
