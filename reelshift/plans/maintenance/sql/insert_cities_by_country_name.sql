WITH requests AS (
    SELECT DISTINCT change_id, changed_at, city_id, l.city,
           (SELECT min(country_id) FROM city c WHERE c.country = l.country) AS country_id
    FROM change_log l
    WHERE table_name = 'city' AND op = 'put'
)
SELECT change_id, city_id, city, country_id,
       CASE WHEN city_id IS NULL THEN 'no_key'
            WHEN country_id IS NULL THEN 'unknown_country'
            WHEN count(country_id) OVER this_and_later > 1 THEN 'superseded'
            WHEN city_id IN (SELECT city_id FROM city) THEN 'replaced'
            ELSE 'inserted' END AS outcome
FROM requests
WINDOW this_and_later AS (PARTITION BY city_id ORDER BY changed_at DESC, change_id DESC)
