SELECT date_trunc('hour', changed_at) AS hour_start, table_name, op,
       count(DISTINCT change_id) AS changes
FROM change_log
GROUP BY ALL
