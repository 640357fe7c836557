WITH rented AS (
    SELECT title, categories, length >= 60 OR length IS NULL AS stays
    FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
), entries AS (
    SELECT 'title' AS summary, title AS name, stays FROM rented
    UNION ALL
    SELECT 'category', unnest(categories).name, stays FROM rented
)
SELECT summary, name, count(*) AS stored_count, count(*) FILTER (stays) AS fresh_count,
       CASE fresh_count WHEN 0 THEN 'removed' WHEN stored_count THEN 'unchanged' ELSE 'changed' END
           AS status
FROM entries
WHERE name IS NOT NULL
GROUP BY summary, name
