-- Each line joins a child to its parent, and then counts on both sides of the join.
WITH country AS (
    SELECT DISTINCT country_id FROM city WHERE country IS NOT NULL
), counts (child_table, child_column, child_rows, filled, matched, named_keys, found_keys) AS (
    SELECT 'rental', 'inventory_id',
           count(*), count(c.id), count(p.id), count(DISTINCT c.id), count(DISTINCT p.id)
    FROM (SELECT inventory_id AS id FROM rental) c
    LEFT JOIN (SELECT inventory_id AS id FROM inventory) p USING (id)
    UNION ALL
    SELECT 'rental', 'customer_id',
           count(*), count(c.id), count(p.id), count(DISTINCT c.id), count(DISTINCT p.id)
    FROM (SELECT customer_id AS id FROM rental) c
    LEFT JOIN (SELECT customer_id AS id FROM rental_customer) p USING (id)
    UNION ALL
    SELECT 'rental', 'staff_id',
           count(*), count(c.id), count(p.id), count(DISTINCT c.id), count(DISTINCT p.id)
    FROM (SELECT staff_id AS id FROM rental) c
    LEFT JOIN (SELECT staff_id AS id FROM staff) p USING (id)
    UNION ALL
    SELECT 'payment', 'customer_id',
           count(*), count(c.id), count(p.id), count(DISTINCT c.id), count(DISTINCT p.id)
    FROM (SELECT customer_id AS id FROM payment) c
    LEFT JOIN (SELECT customer_id AS id FROM rental_customer) p USING (id)
    UNION ALL
    SELECT 'payment', 'staff_id',
           count(*), count(c.id), count(p.id), count(DISTINCT c.id), count(DISTINCT p.id)
    FROM (SELECT staff_id AS id FROM payment) c
    LEFT JOIN (SELECT staff_id AS id FROM staff) p USING (id)
    UNION ALL
    SELECT 'inventory', 'store_id',
           count(*), count(c.id), count(p.id), count(DISTINCT c.id), count(DISTINCT p.id)
    FROM (SELECT store_id AS id FROM inventory) c
    LEFT JOIN (SELECT store_id AS id FROM store) p USING (id)
    UNION ALL
    SELECT 'inventory', 'film_id',
           count(*), count(c.id), count(p.id), count(DISTINCT c.id), count(DISTINCT p.id)
    FROM (SELECT film_id AS id FROM inventory) c
    LEFT JOIN (SELECT film_id AS id FROM film) p USING (id)
    UNION ALL
    SELECT 'film_actor', 'actor_id',
           count(*), count(c.id), count(p.id), count(DISTINCT c.id), count(DISTINCT p.id)
    FROM (SELECT actor_id AS id FROM film_actor) c
    LEFT JOIN (SELECT actor_id AS id FROM actor) p USING (id)
    UNION ALL
    SELECT 'film_actor', 'film_id',
           count(*), count(c.id), count(p.id), count(DISTINCT c.id), count(DISTINCT p.id)
    FROM (SELECT film_id AS id FROM film_actor) c
    LEFT JOIN (SELECT film_id AS id FROM film) p USING (id)
    UNION ALL
    SELECT 'rental_customer', 'store_id',
           count(*), count(c.id), count(p.id), count(DISTINCT c.id), count(DISTINCT p.id)
    FROM (SELECT store_id AS id FROM rental_customer) c
    LEFT JOIN (SELECT store_id AS id FROM store) p USING (id)
    UNION ALL
    SELECT 'rental_customer', 'address_id',
           count(*), count(c.id), count(p.id), count(DISTINCT c.id), count(DISTINCT p.id)
    FROM (SELECT address_id AS id FROM rental_customer) c
    LEFT JOIN (SELECT address_id AS id FROM address) p USING (id)
    UNION ALL
    SELECT 'staff', 'store_id',
           count(*), count(c.id), count(p.id), count(DISTINCT c.id), count(DISTINCT p.id)
    FROM (SELECT store_id AS id FROM staff) c
    LEFT JOIN (SELECT store_id AS id FROM store) p USING (id)
    UNION ALL
    SELECT 'store', 'manager_staff_id',
           count(*), count(c.id), count(p.id), count(DISTINCT c.id), count(DISTINCT p.id)
    FROM (SELECT manager_staff_id AS id FROM store) c
    LEFT JOIN (SELECT staff_id AS id FROM staff) p USING (id)
    UNION ALL
    SELECT 'store', 'address_id',
           count(*), count(c.id), count(p.id), count(DISTINCT c.id), count(DISTINCT p.id)
    FROM (SELECT address_id AS id FROM store) c
    LEFT JOIN (SELECT address_id AS id FROM address) p USING (id)
    UNION ALL
    SELECT 'address', 'city_id',
           count(*), count(c.id), count(p.id), count(DISTINCT c.id), count(DISTINCT p.id)
    FROM (SELECT city_id AS id FROM address) c
    LEFT JOIN (SELECT city_id AS id FROM city) p USING (id)
    UNION ALL
    SELECT 'city', 'country_id',
           count(*), count(c.id), count(p.id), count(DISTINCT c.id), count(DISTINCT p.id)
    FROM (SELECT country_id AS id FROM city) c
    LEFT JOIN (SELECT country_id AS id FROM country) p USING (id)
)
SELECT child_table, child_column, child_rows, child_rows - filled AS null_rows,
       filled - matched AS orphan_rows, named_keys - found_keys AS missing_keys
FROM counts
