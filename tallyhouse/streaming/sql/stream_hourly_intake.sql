-- uses: valued_changes
SELECT
    date_trunc('hour', changed_at) AS hour_start, distribution_channel, count(*) AS line_count, sum(amount) AS revenue
FROM valued_changes
WHERE change_type = 'I' AND amount IS NOT NULL AND distribution_channel IS NOT NULL
GROUP BY ALL
