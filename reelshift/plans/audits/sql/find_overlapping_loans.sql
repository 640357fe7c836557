WITH loans AS (
    SELECT *, row_number() OVER (PARTITION BY inventory_id ORDER BY rental_date, rental_id) AS turn
    FROM rental
    WHERE inventory_id IS NOT NULL AND rental_date IS NOT NULL
)
SELECT l.rental_id, l.inventory_id, l.rental_date,
       e.rental_id AS previous_rental_id, e.return_date AS previous_return_date
FROM loans l JOIN loans e ON e.inventory_id = l.inventory_id AND e.turn < l.turn
WHERE e.return_date > l.rental_date OR (e.return_date IS NULL AND e.turn = l.turn - 1)
QUALIFY row_number() OVER (
    PARTITION BY l.rental_id ORDER BY e.turn = l.turn - 1 DESC, e.return_date DESC, e.rental_id DESC
) = 1
