WITH requests AS (
    SELECT staff_id, password
    FROM change_log
    WHERE table_name = 'staff' AND op = 'patch' AND staff_id IS NOT NULL
      AND list_contains(set_columns, 'password')
    QUALIFY row_number() OVER (PARTITION BY staff_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT staff_id, username, if(r.staff_id IS NULL, s.password, r.password) AS password,
       r.staff_id IS NOT NULL AS updated
FROM staff s LEFT JOIN requests r USING (staff_id)
