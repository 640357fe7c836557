WITH doomed_films AS (
    SELECT film_id FROM film WHERE length < 60
), doomed_copies AS (
    SELECT inventory_id FROM inventory SEMI JOIN doomed_films USING (film_id)
), doomed_rentals AS (
    SELECT rental_id FROM rental SEMI JOIN doomed_copies USING (inventory_id)
), sizes (table_name, purged_in, all_rows, doomed) AS (
    SELECT 'film', 1, count(*), (SELECT count(*) FROM doomed_films) FROM film
    UNION ALL SELECT 'inventory', 2, count(*), (SELECT count(*) FROM doomed_copies) FROM inventory
    UNION ALL SELECT 'rental', 3, count(*), (SELECT count(*) FROM doomed_rentals) FROM rental
)
SELECT stage, table_name, all_rows - if(stage < purged_in, 0, doomed) AS table_rows,
       if(stage < purged_in, doomed, 0) AS remaining, remaining > 0 AS any_remaining
FROM (SELECT unnest([0, 1, 2, 3]) AS stage, * FROM sizes)
