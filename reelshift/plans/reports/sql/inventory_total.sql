SELECT count(*) AS copies FROM inventory
