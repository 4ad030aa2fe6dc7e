WITH spans AS (
    SELECT
        amount, CAST(created_at AS DATE) AS opened,
        if(recorded_at < created_at, opened, CAST(recorded_at AS DATE)) AS closed
    FROM {{first_recordings}}
), calendar AS (
    SELECT CAST(
        unnest(generate_series(min(opened), max(coalesce(closed, opened)), INTERVAL 1 DAY)) AS DATE
    ) AS backlog_date
    FROM spans
)
SELECT
    backlog_date, count(*) FILTER (opened = backlog_date) AS n_opened,
    count(*) FILTER (closed = backlog_date) AS n_closed,
    count(*) FILTER (closed IS NULL OR closed > backlog_date) AS n_open,
    coalesce(sum(amount) FILTER (closed IS NULL OR closed > backlog_date), 0) AS open_amount
FROM calendar JOIN spans ON opened <= backlog_date
GROUP BY ALL
