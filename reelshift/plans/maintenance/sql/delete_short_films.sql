SELECT film_id, title, length FROM film WHERE length >= 60 OR length IS NULL
