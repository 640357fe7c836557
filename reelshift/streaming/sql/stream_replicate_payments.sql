SELECT payment_id, customer_id, staff_id, amount
FROM (
    FROM payment
    UNION ALL BY NAME
    FROM change_log WHERE table_name = 'payment' AND op = 'put' AND payment_id IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY payment_id ORDER BY changed_at DESC NULLS LAST, change_id DESC
) = 1
