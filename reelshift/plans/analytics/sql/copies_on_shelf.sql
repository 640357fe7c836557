WITH latest AS (
    SELECT inventory_id, return_date IS NULL AS is_out
    FROM rental
    QUALIFY row_number() OVER (
        PARTITION BY inventory_id ORDER BY rental_date DESC NULLS LAST, rental_id DESC
    ) = 1
)
SELECT store_id, count(*) FILTER (is_out) AS on_loan,
       count(*) FILTER (is_out IS NOT TRUE) AS on_shelf,
       count(*) FILTER (is_out IS NULL) AS never_rented,
       count(DISTINCT film_id) FILTER (is_out IS NOT TRUE) AS films_on_shelf
FROM inventory LEFT JOIN latest USING (inventory_id)
GROUP BY store_id
