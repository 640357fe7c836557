SELECT (row_number() OVER (ORDER BY count(*) DESC, customer_id NULLS LAST))::INTEGER AS position,
       customer_id, count(*) AS rental_count
FROM rental
GROUP BY customer_id
QUALIFY position <= 10
