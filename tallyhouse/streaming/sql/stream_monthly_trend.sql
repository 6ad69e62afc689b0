-- uses: selected_lines
SELECT
    year, month, left(month_name, 3) || ' ' || year AS period, count(*) AS line_count,
    sum(amount) AS revenue, sum(profit) AS profit, sum(discount_amount) AS discount_amount
FROM selected_lines
GROUP BY ALL
