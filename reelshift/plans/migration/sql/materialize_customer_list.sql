SELECT customer_id AS id, first_name || ' ' || last_name AS name,
       a.address, postal_code, phone, c.city, country,
       CASE WHEN activebool THEN 'active' ELSE '' END AS notes, store_id AS sid
FROM rental_customer
JOIN address a USING (address_id)
JOIN city c USING (city_id)
WHERE country IS NOT NULL
