WITH covered AS (
    SELECT * FROM {{poll_windows}}
    WHERE window_begin <= window_end
        AND poll_id IN (SELECT poll_id FROM {{walked_pages}} WHERE complete)
), gaps AS (
    SELECT DISTINCT
        (SELECT max(window_end) FROM covered e WHERE e.window_begin < c.window_begin) AS gap_begin,
        window_begin AS gap_end
    FROM covered c
)
SELECT * FROM gaps WHERE gap_begin < gap_end
