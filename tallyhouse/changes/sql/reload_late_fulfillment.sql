-- uses: rescheduled_fact_sales
FROM rescheduled_fact_sales
