SELECT rental_id, r.rental_id IS NOT NULL AS found, inventory_id, customer_id, staff_id
FROM (SELECT DISTINCT rental_id FROM change_log
      WHERE table_name = 'rental' AND rental_id IS NOT NULL)
LEFT JOIN rental r USING (rental_id)
