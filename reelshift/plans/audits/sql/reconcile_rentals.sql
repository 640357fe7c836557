WITH latest AS (
    SELECT rental_id, inventory_id, customer_id, staff_id, op
    FROM change_log
    WHERE table_name = 'rental' AND op IN ('put', 'delete') AND rental_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY changed_at DESC, change_id DESC) = 1
), changed AS (
    SELECT rental_id, inventory_id, customer_id, staff_id FROM latest WHERE op = 'put'
    UNION ALL
    SELECT rental_id, inventory_id, customer_id, staff_id
    FROM rental ANTI JOIN latest USING (rental_id)
)
SELECT rental_id,
       CASE WHEN t.rental_id IS NULL THEN 'only_source'
            WHEN s.rental_id IS NULL THEN 'only_target'
            ELSE 'different' END AS status,
       if(status = 'different',
          if(s.inventory_id IS DISTINCT FROM t.inventory_id, ['inventory_id'], [])
          || if(s.customer_id IS DISTINCT FROM t.customer_id, ['customer_id'], [])
          || if(s.staff_id IS DISTINCT FROM t.staff_id, ['staff_id'], []),
          []) AS differing_columns
FROM rental s FULL JOIN changed t USING (rental_id)
WHERE status <> 'different' OR len(differing_columns) > 0
