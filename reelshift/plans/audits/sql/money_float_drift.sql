WITH amounts AS (
    SELECT staff_id, amount, round(amount::VARCHAR::FLOAT::DOUBLE * 100)::BIGINT * 0.01 AS stored
    FROM payment
    WHERE amount IS NOT NULL
)
SELECT staff_id, count(*) AS payments, sum(amount)::DECIMAL(22, 2) AS exact_revenue,
       sum(stored)::DECIMAL(22, 2) AS stored_revenue,
       count(*) FILTER (stored <> amount) AS damaged_payments,
       sum(stored - amount)::DECIMAL(22, 2) AS drift
FROM amounts
GROUP BY staff_id
