-- uses: submission_source
SELECT * FROM submission_source WHERE coalesce(dequeue_count, 0) <= 3
