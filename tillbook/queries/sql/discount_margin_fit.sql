SELECT *, if(slope < 0, -intercept / slope, NULL) AS break_even_discount FROM (
    SELECT category, sub_category, count(*) AS line_count,
        if(count(DISTINCT discount) > 1, regr_intercept(margin, discount), NULL) AS intercept,
        if(count(DISTINCT discount) > 1, regr_slope(margin, discount), NULL) AS slope,
        if(count(DISTINCT discount) > 1 AND count(DISTINCT margin) > 1, regr_r2(margin, discount), NULL) AS r_squared
    FROM (
        SELECT *, (profit * 10000)::BIGINT / (sales * 10000)::BIGINT AS margin
        FROM sales_orders JOIN products USING (product_id)
        WHERE sales > 0 AND profit IS NOT NULL AND discount IS NOT NULL
    ) GROUP BY ALL
)
