-- uses: log_ingest
SELECT to_timestamp((epoch_us(logged_at) // 900000000 - step) * 900) AS window_start, logger,
    count(*) AS line_count, count(*) FILTER (log_level IN ('ERROR', 'CRITICAL')) AS error_lines,
    error_lines / line_count AS error_share
FROM (SELECT *, unnest(range(4)) AS step FROM log_ingest WHERE well_formed)
GROUP BY window_start, logger
