SELECT film_id, title, description, release_year, language_id, rental_duration,
       rental_rate::VARCHAR::FLOAT AS rental_rate,
       length,
       replacement_cost::VARCHAR::FLOAT AS replacement_cost,
       rating,
       last_update - to_microseconds(microsecond(last_update) % 1000) AS last_update,
       special_features, fulltext
FROM film
