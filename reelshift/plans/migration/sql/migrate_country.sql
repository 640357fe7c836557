SELECT country_id, min(country) AS country
FROM city
WHERE country_id IS NOT NULL AND country IS NOT NULL
GROUP BY country_id
