WITH links AS (
    SELECT unnest(categories) AS category
    FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
)
SELECT category.name AS category_name, count(*) AS rental_count
FROM links
WHERE category.name IS NOT NULL
GROUP BY ALL
