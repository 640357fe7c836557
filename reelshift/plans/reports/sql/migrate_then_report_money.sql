WITH people (report, person_id, store_id, name) AS (
    SELECT 'staff', staff_id, store_id, concat(first_name, ' ', last_name) FROM staff
    UNION ALL
    SELECT 'customer', customer_id, store_id, concat(first_name, ' ', last_name) FROM rental_customer
    UNION ALL SELECT unnest(['staff', 'customer']), NULL, NULL, NULL
), booked (report, person_id, payment_id, amount) AS (
    SELECT 'staff', s.staff_id, payment_id, amount
    FROM payment p LEFT JOIN staff s ON s.staff_id = p.staff_id
    UNION ALL
    SELECT 'customer', c.customer_id, payment_id, amount
    FROM payment p LEFT JOIN rental_customer c ON c.customer_id = p.customer_id
)
SELECT p.report, p.person_id, store_id, name, count(payment_id) AS payments,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue
FROM people p
LEFT JOIN booked b ON b.report = p.report AND b.person_id IS NOT DISTINCT FROM p.person_id
GROUP BY p.report, p.person_id, store_id, name
