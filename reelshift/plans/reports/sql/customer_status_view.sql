SELECT customer_id AS id, concat(first_name, ' ', last_name) AS name,
       a.address, postal_code AS zip_code, phone, c.city, country,
       CASE active WHEN 1 THEN 'active' WHEN 0 THEN 'inactive' END AS notes, store_id AS sid
FROM rental_customer
JOIN address a USING (address_id)
JOIN city c USING (city_id)
WHERE country IS NOT NULL
