SELECT staff_id, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue,
       revenue::VARCHAR AS revenue_text
FROM staff LEFT JOIN payment USING (staff_id)
GROUP BY staff_id
