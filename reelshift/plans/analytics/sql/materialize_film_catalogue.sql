WITH casts AS (
    SELECT film_id,
           list({actor_id: actor_id, first_name: first_name, last_name: last_name} ORDER BY actor_id)
               AS actors
    FROM (SELECT DISTINCT film_id, actor_id FROM film_actor) LEFT JOIN actor USING (actor_id)
    GROUP BY film_id
), stock AS (
    SELECT film_id, count(DISTINCT inventory_id) AS copies, count(DISTINCT store_id) AS stores,
           count(rental_id) AS rental_count
    FROM inventory LEFT JOIN rental USING (inventory_id)
    GROUP BY film_id
)
SELECT film_id, title,
       coalesce(list_sort(list_distinct([c.name FOR c IN categories])), []) AS category_names,
       coalesce(actors, []) AS actors, coalesce(copies, 0) AS copies, coalesce(stores, 0) AS stores,
       coalesce(rental_count, 0) AS rental_count
FROM film LEFT JOIN casts USING (film_id) LEFT JOIN stock USING (film_id)
