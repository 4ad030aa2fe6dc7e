SELECT poll_id, min(window_begin) AS window_begin, max(window_end) AS window_end
FROM feed_pages
GROUP BY poll_id
