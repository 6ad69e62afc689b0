-- uses: selected_lines
SELECT year, month, month_name, sum(amount) AS amount, left(month_name, 3) || ' ' || year AS period
FROM selected_lines
GROUP BY year, month, month_name
