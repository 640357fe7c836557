WITH rented AS (
    SELECT title, categories
    FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
), lines (report, cut, position, item, value) AS (
    SELECT 'copies', NULL, 1, 'all', count(*) FROM inventory
    UNION ALL
    SELECT 'store_films', NULL, row_number() OVER (ORDER BY store_id NULLS LAST),
           store_id::VARCHAR, count(DISTINCT film_id)
    FROM inventory GROUP BY store_id
    UNION ALL
    SELECT 'top_actors', 10, row_number() OVER (ORDER BY count(DISTINCT film_id) DESC, actor_id),
           actor_id::VARCHAR, count(DISTINCT film_id)
    FROM film_actor WHERE actor_id >= 0 AND film_id >= 0 GROUP BY actor_id
    UNION ALL
    SELECT 'staff_revenue', NULL, row_number() OVER (ORDER BY staff_id),
           staff_id::VARCHAR, coalesce(sum(amount), 0)
    FROM staff LEFT JOIN payment USING (staff_id) GROUP BY staff_id
    UNION ALL
    SELECT 'top_renters', 10, row_number() OVER (ORDER BY count(*) DESC, customer_id NULLS LAST),
           customer_id::VARCHAR, count(*)
    FROM rental GROUP BY customer_id
    UNION ALL
    SELECT 'top_spenders', 10,
           row_number() OVER (ORDER BY coalesce(sum(amount), 0) DESC, customer_id),
           customer_id::VARCHAR, coalesce(sum(amount), 0)
    FROM rental_customer LEFT JOIN payment USING (customer_id) GROUP BY customer_id
    UNION ALL
    SELECT 'top_films', 10, row_number() OVER (ORDER BY count(*) DESC, title), title, count(*)
    FROM rented WHERE title IS NOT NULL GROUP BY title
    UNION ALL
    SELECT 'top_categories', 3, row_number() OVER (ORDER BY count(*) DESC, name), name, count(*)
    FROM (SELECT unnest(categories).name AS name FROM rented) WHERE name IS NOT NULL GROUP BY name
    UNION ALL
    SELECT 'customers', 10, row_number() OVER (ORDER BY customer_id), customer_id::VARCHAR, NULL
    FROM rental_customer JOIN address USING (address_id) JOIN city USING (city_id)
    WHERE country IS NOT NULL
)
SELECT report, position, item, value::DECIMAL(22, 2) AS value
FROM lines
WHERE cut IS NULL OR position <= cut
