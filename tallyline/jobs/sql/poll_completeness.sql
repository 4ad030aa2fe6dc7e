SELECT *
FROM (
    SELECT poll_id, count(*) AS n_responses, count(*) - count(results) AS n_failed
    FROM {{responses}}
    GROUP BY ALL
) JOIN (
    SELECT
        poll_id, CAST(coalesce(sum(len(results)), 0) AS BIGINT) AS n_records, complete,
        max(page_offset) FILTER (results IS NULL) AS resume_offset
    FROM {{walked_pages}}
    GROUP BY ALL
) USING (poll_id)
