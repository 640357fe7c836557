SELECT CASE grouping(country, city_id) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'total' END
           AS level,
       country, city_id, c.city, count(DISTINCT customer_id) AS customers,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue
FROM rental_customer
JOIN address USING (address_id)
JOIN city c USING (city_id)
LEFT JOIN payment USING (customer_id)
WHERE country IS NOT NULL
GROUP BY GROUPING SETS ((country, city_id, c.city), (country), ())
