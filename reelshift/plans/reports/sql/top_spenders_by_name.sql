WITH spenders AS (
    SELECT concat(first_name, ' ', last_name) AS name, store_id,
           sum(amount)::DECIMAL(22, 2) AS revenue
    FROM rental_customer LEFT JOIN payment USING (customer_id)
    GROUP BY ALL
)
SELECT (row_number() OVER ranking)::INTEGER AS position, *
FROM spenders
WINDOW ranking AS (ORDER BY revenue DESC NULLS FIRST, store_id NULLS LAST, name)
QUALIFY position <= 10
