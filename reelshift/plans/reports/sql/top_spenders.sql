WITH spenders AS (
    SELECT customer_id, concat(first_name, ' ', last_name) AS name, store_id,
           coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue
    FROM rental_customer LEFT JOIN payment USING (customer_id)
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY revenue DESC, customer_id))::INTEGER AS position, *
FROM spenders
QUALIFY position <= 10
