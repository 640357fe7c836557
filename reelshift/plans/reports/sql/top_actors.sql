SELECT (row_number() OVER (ORDER BY film_count DESC, actor_id))::INTEGER AS position,
       actor_id, first_name, last_name, film_count
FROM (SELECT actor_id, count(DISTINCT film_id) AS film_count FROM film_actor GROUP BY ALL)
LEFT JOIN actor USING (actor_id)
QUALIFY position <= 10
