WITH records AS (
    SELECT customer_id AS id,
           [customer_id::VARCHAR, first_name || ' ' || last_name, a.address, postal_code, phone,
            c.city, country, CASE WHEN activebool THEN 'active' END, store_id::VARCHAR] AS fields,
           [5, 22, 40, 6, 14, 27, 20, 7, 2] AS widths
    FROM rental_customer JOIN address a USING (address_id) JOIN city c USING (city_id)
    WHERE country IS NOT NULL
), cells AS (
    SELECT id, generate_subscripts(fields, 1) AS place,
           regexp_replace(coalesce(unnest(fields), ''), '[\r\n]', ' ', 'g') AS cell,
           unnest(widths) AS width
    FROM records
)
SELECT id, string_agg(cell || repeat(' ', width - length(cell)), '' ORDER BY place) AS line
FROM cells
GROUP BY id
