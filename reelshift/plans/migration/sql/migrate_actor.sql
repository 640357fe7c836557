SELECT printf('%032x', actor_id)::UUID::VARCHAR AS actor_id, first_name, last_name,
       last_update - to_microseconds(microsecond(last_update) % 1000) AS last_update
FROM actor
WHERE actor_id >= 0
