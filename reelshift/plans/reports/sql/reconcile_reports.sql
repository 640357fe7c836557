WITH roles AS (
    SELECT actor_id, concat(first_name, ' ', last_name) AS name, film_id
    FROM actor LEFT JOIN film_actor USING (actor_id)
), takings AS (
    SELECT staff_id, concat(first_name, ' ', last_name) AS name, amount
    FROM staff LEFT JOIN payment USING (staff_id)
), spending AS (
    SELECT customer_id, concat(first_name, ' ', last_name) AS name, store_id, amount
    FROM rental_customer LEFT JOIN payment USING (customer_id)
), lines (side, report, name, store_id, value) AS (
    SELECT 'target', 'spenders', name, store_id, coalesce(sum(amount), 0)
    FROM spending GROUP BY customer_id, name, store_id
    UNION ALL
    SELECT 'source', 'spenders', name, store_id, sum(amount) FROM spending GROUP BY name, store_id
    UNION ALL
    SELECT 'target', 'staff', name, NULL, coalesce(sum(amount), 0)
    FROM takings GROUP BY staff_id, name
    UNION ALL
    SELECT 'source', 'staff', name, NULL, sum(amount) FROM takings GROUP BY name
    UNION ALL
    SELECT 'target', 'actors', name, NULL, count(DISTINCT film_id)
    FROM roles GROUP BY actor_id, name
    UNION ALL
    SELECT 'source', 'actors', name, NULL, count(DISTINCT film_id) FROM roles GROUP BY name
)
SELECT report, name, store_id, value::DECIMAL(22, 2) AS value,
       count(*) FILTER (side = 'target') AS target_rows,
       count(*) FILTER (side = 'source') AS source_rows
FROM lines
GROUP BY ALL
HAVING target_rows <> source_rows
