WITH cells AS (
    SELECT 'rental' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM rental)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'payment' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM payment)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'inventory' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM inventory)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'rental_customer' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM rental_customer)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'address' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM address)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(cells.table_name) AS row_count,
       row_count - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
       CASE WHEN ends_with(column_name, '_id') THEN
           count(cell) - count(TRY_CAST(cell AS INTEGER))
       END AS beyond_int32
FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('rental', 'payment', 'inventory', 'rental_customer', 'address')
GROUP BY table_name, column_name
