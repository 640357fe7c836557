SELECT customer_id, store_id, if(activebool, 'active', '') AS list_notes,
       CASE active WHEN 1 THEN 'active' WHEN 0 THEN 'inactive' END AS view_notes
FROM rental_customer
WHERE coalesce(activebool, false) <> coalesce(active = 1, false)
