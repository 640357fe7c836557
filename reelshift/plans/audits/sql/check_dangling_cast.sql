SELECT DISTINCT actor_id, film_id, if(f.film_id IS NULL, 'already_missing', 'purged') AS cause
FROM film_actor LEFT JOIN film f USING (film_id)
WHERE f.film_id IS NULL OR length < 60
