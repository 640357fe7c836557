SELECT DISTINCT printf('%032x', actor_id)::UUID::VARCHAR AS actor_uuid,
                printf('%032x', film_id)::UUID::VARCHAR AS film_uuid,
                film_id, title, first_name, last_name
FROM film_actor JOIN film USING (film_id) LEFT JOIN actor USING (actor_id)
WHERE actor_id >= 0 AND film_id >= 0
