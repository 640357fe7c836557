WITH home AS (SELECT min(country_id) AS country_id FROM city WHERE country = 'Orvanthia')
SELECT inventory_id, film_id, store_id AS old_store_id, 3::BIGINT AS store_id,
       999::BIGINT AS address_id,
       (SELECT least(min(city_id), 999) FROM city c JOIN home USING (country_id)
        WHERE c.city = 'Quellmoor') AS city_id,
       (SELECT country_id FROM home) AS country_id
FROM inventory
