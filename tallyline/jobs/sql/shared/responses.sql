-- Every response with the elements of its results array; null unless the response is good.
SELECT
    *, CASE WHEN json_type(page, '$.results') = 'ARRAY' THEN page -> '$.results[*]' END AS results
FROM (SELECT
    *, CASE WHEN json_valid(body) THEN body END AS page FROM feed_pages)
