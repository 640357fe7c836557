WITH writes AS (
    SELECT payment_id, customer_id, staff_id, amount
    FROM change_log
    WHERE table_name = 'payment' AND op = 'put' AND payment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * FROM writes
UNION ALL
SELECT payment_id, customer_id, staff_id, amount FROM payment ANTI JOIN writes USING (payment_id)
