-- Each poll's steps from offset 0 on, up to and including the one at which it stops.
WITH RECURSIVE chosen AS (
    SELECT DISTINCT ON (poll_id, page_offset) poll_id, page_offset, fetched_at, results
    FROM {{responses}}
    WHERE results IS NOT NULL
    ORDER BY fetched_at, body
), steps AS (
    SELECT DISTINCT poll_id, 0 AS page_offset FROM feed_pages
    UNION ALL
    SELECT poll_id, page_offset + 1000
    FROM steps JOIN chosen USING (poll_id, page_offset)
    WHERE len(results) > 0
)
SELECT *, bool_and(results IS NOT NULL) OVER (PARTITION BY poll_id) AS complete
FROM steps LEFT JOIN chosen USING (poll_id, page_offset)
