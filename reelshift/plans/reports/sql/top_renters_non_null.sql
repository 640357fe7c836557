SELECT customer_id, count(*) FILTER (customer_id IS NOT NULL) AS rental_count
FROM rental
GROUP BY ALL
ORDER BY rental_count DESC, customer_id
LIMIT 10
