SELECT address_id, address, district, city_id, postal_code FROM address
