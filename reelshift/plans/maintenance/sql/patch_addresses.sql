WITH patches AS (
    SELECT * FROM change_log
    WHERE table_name = 'address' AND op = 'patch' AND address_id IS NOT NULL
), latest AS (
    SELECT * FROM (SELECT unnest(set_columns) AS named, * FROM patches)
    QUALIFY row_number() OVER (
        PARTITION BY address_id, named ORDER BY changed_at DESC, change_id DESC
    ) = 1
), patched AS (
    SELECT ids.address_id,
           if(p1.named IS NULL, stored.address, p1.address) AS address,
           if(p2.named IS NULL, stored.district, p2.district) AS district,
           if(p3.named IS NULL, stored.city_id, p3.city_id) AS city_id,
           if(p4.named IS NULL, stored.postal_code, p4.postal_code) AS postal_code
    FROM (SELECT address_id FROM address UNION SELECT address_id FROM patches) ids
    LEFT JOIN address stored ON stored.address_id = ids.address_id
    LEFT JOIN latest p1 ON p1.address_id = ids.address_id AND p1.named = 'address'
    LEFT JOIN latest p2 ON p2.address_id = ids.address_id AND p2.named = 'district'
    LEFT JOIN latest p3 ON p3.address_id = ids.address_id AND p3.named = 'city_id'
    LEFT JOIN latest p4 ON p4.address_id = ids.address_id AND p4.named = 'postal_code'
)
SELECT * FROM patched
