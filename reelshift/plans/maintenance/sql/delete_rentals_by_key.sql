SELECT rental_id, inventory_id, customer_id, staff_id
FROM rental
ANTI JOIN (SELECT rental_id FROM change_log WHERE table_name = 'rental' AND op = 'delete')
    USING (rental_id)
