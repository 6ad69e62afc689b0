-- uses: clean_lines
SELECT
    product_category,
    customer_segment,
    line_count,
    CASE WHEN fits THEN intercept END AS intercept,
    CASE WHEN fits THEN if(varies, slope, 0) END AS slope,
    CASE WHEN fits AND varies THEN r_squared END AS r_squared
FROM (
    SELECT
        product_category,
        customer_segment,
        count(*) AS line_count,
        count(*) >= 30 AND count(DISTINCT discount_pct) > 1 AS fits,
        count(DISTINCT order_quantity) > 1 AS varies,
        regr_intercept(ln(order_quantity), discount_pct) AS intercept,
        regr_slope(ln(order_quantity), discount_pct) AS slope,
        regr_r2(ln(order_quantity), discount_pct) AS r_squared
    FROM clean_lines
    WHERE product_category IS NOT NULL AND customer_segment IS NOT NULL AND discount_pct < 1
    GROUP BY ALL
)
