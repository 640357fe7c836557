WITH doomed_films AS (
    SELECT film_id FROM film WHERE length < 60
), doomed_copies AS (
    SELECT inventory_id FROM inventory SEMI JOIN doomed_films USING (film_id)
), doomed_rentals AS (
    SELECT rental_id FROM rental SEMI JOIN doomed_copies USING (inventory_id)
), balance (table_name, rows_before, rows_deleted, orphans_after) AS (
    SELECT 'film', count(*), (SELECT count(*) FROM doomed_films), 0 FROM film
    UNION ALL
    SELECT 'inventory', count(*), (SELECT count(*) FROM doomed_copies),
           count(film_id) FILTER (film_id NOT IN (SELECT film_id FROM film))
    FROM inventory
    UNION ALL
    SELECT 'rental', count(*), (SELECT count(*) FROM doomed_rentals),
           count(inventory_id) FILTER (inventory_id NOT IN (SELECT inventory_id FROM inventory))
    FROM rental
)
SELECT table_name, rows_before, rows_deleted, rows_before - rows_deleted AS rows_after,
       orphans_after
FROM balance
