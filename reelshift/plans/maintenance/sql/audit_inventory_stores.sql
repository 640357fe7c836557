SELECT 'before' AS phase, store_id, count(*) AS copies FROM inventory GROUP BY store_id
UNION ALL
SELECT 'after', 3, count(*) FROM inventory HAVING count(*) > 0
