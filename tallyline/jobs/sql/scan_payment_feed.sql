WITH pages AS (SELECT * FROM {{walked_pages}} WHERE complete), records AS {{unnested}}
SELECT poll_id, page_offset, item_no, payment_id, amount, created_at, status
FROM {{flattened}} JOIN {{poll_windows}} USING (poll_id)
WHERE created_at IS NULL OR created_at BETWEEN window_begin AND window_end
