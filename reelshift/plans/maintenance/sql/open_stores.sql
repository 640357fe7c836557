WITH accepted AS (
    SELECT *, row_number() OVER (ORDER BY changed_at, change_id) AS step
    FROM change_log
    JOIN (SELECT country, min(country_id) AS country_id FROM city GROUP BY ALL) USING (country)
    WHERE table_name = 'store' AND op = 'open' AND country_id IS NOT NULL AND store_id IS NOT NULL
      AND address_id IS NOT NULL AND city_id IS NOT NULL AND city IS NOT NULL
), cities AS (
    SELECT city_id, city, country_id
    FROM accepted QUALIFY step = max(step) OVER (PARTITION BY city_id)
    UNION ALL
    SELECT city_id, c.city, country_id FROM city c ANTI JOIN accepted USING (city_id)
), addresses AS (
    SELECT address_id, r.address,
           coalesce((SELECT min(c.city_id) FROM cities c
                     WHERE c.city = r.city AND c.country_id = r.country_id), r.city_id) AS city_id,
           a.postal_code
    FROM accepted r LEFT JOIN address a USING (address_id)
    QUALIFY step = max(step) OVER (PARTITION BY address_id)
    UNION ALL
    SELECT address_id, a.address, city_id, postal_code
    FROM address a ANTI JOIN accepted USING (address_id)
), stores AS (
    SELECT store_id, staff_id AS manager_staff_id, address_id, true AS opened
    FROM accepted QUALIFY step = max(step) OVER (PARTITION BY store_id)
    UNION ALL
    SELECT store_id, manager_staff_id, address_id, false
    FROM store ANTI JOIN accepted USING (store_id)
)
SELECT store_id, manager_staff_id, address_id, address, city_id, postal_code, opened
FROM stores LEFT JOIN addresses USING (address_id)
