-- uses: clean_lines
SELECT
    customer_segment,
    CASE
        WHEN discount_pct = 0 THEN 'none'
        WHEN discount_pct <= 0.05 THEN 'up_to_5'
        WHEN discount_pct <= 0.1 THEN 'up_to_10'
        WHEN discount_pct <= 0.2 THEN 'up_to_20'
        ELSE 'over_20'
    END AS discount_band,
    count(*) AS line_count,
    count(*) FILTER (round(profit, 6) < 0) AS loss_lines,
    sum(gross_amount) AS gross_amount,
    sum(discount_amount) AS discount_amount,
    sum(amount) AS revenue,
    sum(profit) AS profit,
    coalesce(sum(profit) / nullif(sum(amount), 0) * 100, 0) AS margin_pct
FROM clean_lines
WHERE customer_segment IS NOT NULL
GROUP BY ALL
