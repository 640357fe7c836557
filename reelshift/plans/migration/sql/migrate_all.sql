WITH rented AS (
    SELECT title, categories
    FROM film
    WHERE film_id IN (SELECT film_id FROM inventory JOIN rental USING (inventory_id))
)
SELECT 'film' AS table_name, count(*) AS row_count, 0::BIGINT AS rejected_rows FROM film
UNION ALL SELECT 'inventory', count(*), 0 FROM inventory
UNION ALL SELECT 'rental', count(*), 0 FROM rental
UNION ALL SELECT 'staff', count(*), 0 FROM staff
UNION ALL SELECT 'payment', count(*), 0 FROM payment
UNION ALL SELECT 'customer', count(*), 0 FROM rental_customer
UNION ALL SELECT 'city', count(*), 0 FROM city
UNION ALL SELECT 'address', count(*), 0 FROM address
UNION ALL SELECT 'store', count(*), 0 FROM store
UNION ALL SELECT 'actor', count(*) FILTER (actor_id >= 0), count(*) FILTER (actor_id < 0) FROM actor
UNION ALL
SELECT 'film_actor',
       count(DISTINCT (actor_id, film_id)) FILTER (least(actor_id, film_id) >= 0),
       count(*) FILTER (least(actor_id, film_id) < 0)
FROM film_actor
UNION ALL SELECT 'country', count(DISTINCT country_id), 0 FROM city WHERE country IS NOT NULL
UNION ALL
SELECT 'customer_list', count(country), 0
FROM rental_customer JOIN address USING (address_id) JOIN city USING (city_id)
UNION ALL SELECT 'film_rental_count_by_title', count(DISTINCT title), 0 FROM rented
UNION ALL
SELECT 'category_rental_count', count(DISTINCT category.name), 0
FROM (SELECT unnest(categories) AS category FROM rented)
