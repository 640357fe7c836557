WITH latest AS (
    SELECT rental_id, inventory_id, customer_id, staff_id, op
    FROM change_log
    WHERE table_name = 'rental' AND op IN ('put', 'delete') AND rental_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY changed_at DESC, change_id DESC) = 1
), changed AS (
    SELECT rental_id, inventory_id, customer_id, staff_id FROM latest WHERE op = 'put'
    UNION ALL
    SELECT rental_id, inventory_id, customer_id, staff_id
    FROM rental ANTI JOIN latest USING (rental_id)
)
SELECT title, count(*) FILTER (is_old) AS old_count, count(*) FILTER (NOT is_old) AS rental_count
FROM (SELECT inventory_id, true AS is_old FROM rental
      UNION ALL SELECT inventory_id, false FROM changed)
JOIN inventory USING (inventory_id)
JOIN film USING (film_id)
WHERE title IS NOT NULL
GROUP BY title
