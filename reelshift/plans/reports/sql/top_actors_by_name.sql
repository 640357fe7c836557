SELECT concat(first_name, ' ', last_name) AS name, count(DISTINCT film_id) AS film_count
FROM actor LEFT JOIN film_actor USING (actor_id)
GROUP BY ALL
ORDER BY film_count DESC, name
LIMIT 10
