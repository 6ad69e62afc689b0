-- uses: selected_lines
SELECT
    shipping_mode,
    round_even(avg(shipping_days) * 10, 0) / 10 AS avg_shipping_days,
    sum(amount) AS revenue,
    row_number() OVER (ORDER BY round(sum(amount), 6) DESC, shipping_mode)::INT AS rank_no
FROM selected_lines
WHERE shipping_mode IS NOT NULL
GROUP BY shipping_mode
