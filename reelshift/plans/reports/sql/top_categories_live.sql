WITH links AS (
    SELECT unnest(categories) AS category
    FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
)
SELECT category.name AS name, count(*) AS rental_count
FROM links
WHERE category IS NOT NULL
GROUP BY ALL
ORDER BY rental_count DESC, name NULLS LAST
LIMIT 3
