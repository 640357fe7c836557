-- Replays the changes of each copy one by one, and keeps the instants that leave it different.
WITH RECURSIVE changes AS (
    SELECT DISTINCT inventory_id, changed_at, op, store_id, film_id,
           op = 'put' OR list_contains(set_columns, 'store_id') AS sets_store,
           op = 'put' OR list_contains(set_columns, 'film_id') AS sets_film,
           dense_rank() OVER (PARTITION BY inventory_id ORDER BY changed_at, change_id) AS step
    FROM change_log
    WHERE table_name = 'inventory' AND op IN ('put', 'patch', 'delete') AND inventory_id IS NOT NULL
), states (inventory_id, step, changed_at, present, store_id, film_id) AS (
    SELECT inventory_id, 0::BIGINT, NULL::TIMESTAMP, i.inventory_id IS NOT NULL, store_id, film_id
    FROM inventory i FULL JOIN (SELECT DISTINCT inventory_id FROM changes) USING (inventory_id)
    UNION ALL
    SELECT c.inventory_id, c.step, c.changed_at, op <> 'delete',
           CASE WHEN op = 'delete' THEN NULL WHEN sets_store THEN c.store_id ELSE s.store_id END,
           CASE WHEN op = 'delete' THEN NULL WHEN sets_film THEN c.film_id ELSE s.film_id END
    FROM states s JOIN changes c ON c.inventory_id = s.inventory_id AND c.step = s.step + 1
), instants AS (
    SELECT *, [present::BIGINT, store_id, film_id] AS state
    FROM states
    QUALIFY step = max(step) OVER (PARTITION BY inventory_id, changed_at)
), turns AS (
    FROM instants
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY inventory_id ORDER BY step)
)
SELECT inventory_id, count(*) FILTER (present) OVER in_turn AS version, store_id, film_id,
       changed_at AS valid_from, lead(changed_at) OVER in_turn AS valid_to
FROM turns
WINDOW in_turn AS (PARTITION BY inventory_id ORDER BY step)
QUALIFY present
