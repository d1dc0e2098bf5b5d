-- uses: run_documents
WITH attempts AS (
    SELECT date_trunc('month', min(run_day) OVER so_far)::DATE AS cohort_month,
        (row_number() OVER so_far)::INT AS attempt_no, success,
        (epoch_us(finished_at) - min(epoch_us(finished_at)) OVER so_far) / 3.6e9 AS hours
    FROM run_documents
    WINDOW so_far AS (PARTITION BY issue_key ORDER BY finished_at, run_id)
    QUALIFY count(*) FILTER (success) OVER so_far = (success IS TRUE)::INT
), counted AS (
    SELECT cohort_month, attempt_no, count(*) AS tickets, count(*) FILTER (success) AS passed,
        median(hours) FILTER (success) AS median_hours
    FROM attempts
    GROUP BY ALL
)
SELECT cohort_month, attempt_no, tickets, passed,
    sum(passed) OVER so_far / max(tickets) OVER so_far AS passed_share, median_hours
FROM counted
WINDOW so_far AS (PARTITION BY cohort_month ORDER BY attempt_no)
