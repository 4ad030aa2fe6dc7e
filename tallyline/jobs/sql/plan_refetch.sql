WITH starts AS (
    SELECT gap_end, unnest(
        range(gap_begin + INTERVAL 1 MICROSECOND, gap_end, INTERVAL 10 MINUTES)
    ) AS window_begin
    FROM {{coverage_gaps}}
)
SELECT
    epoch_us(window_begin) AS poll_id, window_begin,
    least(window_begin + INTERVAL 10 MINUTES, gap_end) - INTERVAL 1 MICROSECOND AS window_end
FROM starts
