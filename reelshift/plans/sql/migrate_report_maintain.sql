WITH doomed_films AS (
    SELECT film_id FROM film WHERE length < 60
), doomed_copies AS (
    SELECT inventory_id FROM inventory SEMI JOIN doomed_films USING (film_id)
), doomed_rentals AS (
    SELECT rental_id FROM rental SEMI JOIN doomed_copies USING (inventory_id)
), new_staff AS (
    SELECT staff_id FROM change_log
    WHERE table_name = 'staff' AND op = 'patch' AND list_contains(set_columns, 'password')
    EXCEPT
    SELECT staff_id FROM staff
), balance (table_name, rows_loaded, rows_added, rows_deleted) AS (
    SELECT 'staff', count(*), (SELECT count(staff_id) FROM new_staff), 0 FROM staff
    UNION ALL SELECT 'city', count(*), 1 - count(*) FILTER (city_id = 999), 0 FROM city
    UNION ALL SELECT 'address', count(*), 1 - count(*) FILTER (address_id = 999), 0 FROM address
    UNION ALL SELECT 'store', count(*), 1 - count(*) FILTER (store_id = 3), 0 FROM store
    UNION ALL SELECT 'film', count(*), 0, (SELECT count(*) FROM doomed_films) FROM film
    UNION ALL SELECT 'inventory', count(*), 0, (SELECT count(*) FROM doomed_copies) FROM inventory
    UNION ALL SELECT 'rental', count(*), 0, (SELECT count(*) FROM doomed_rentals) FROM rental
)
SELECT *, rows_loaded + rows_added - rows_deleted AS rows_final FROM balance
