SELECT DISTINCT printf('%032x', actor_id)::UUID::VARCHAR AS actor_id,
                printf('%032x', film_id)::UUID::VARCHAR AS film_id
FROM film_actor
WHERE actor_id >= 0 AND film_id >= 0
