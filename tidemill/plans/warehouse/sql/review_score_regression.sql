-- uses: completed_orders
-- The normal equations on centered variables, solved by Cramer's rule.
SELECT
    unnest(['intercept', 'is_late_delivery', 'shipping_days']) AS term,
    unnest([mean_score - per_late * mean_late - per_day * mean_days, per_late, per_day])
        AS coefficient,
    orders_used
FROM (
    SELECT
        count(*) AS orders_used,
        avg(review_score) AS mean_score,
        avg(is_late_delivery) AS mean_late,
        avg(shipping_days) AS mean_days,
        var_pop(is_late_delivery) AS late_late,
        var_pop(shipping_days) AS days_days,
        covar_pop(is_late_delivery, shipping_days) AS late_days,
        covar_pop(is_late_delivery, review_score) AS late_score,
        covar_pop(shipping_days, review_score) AS days_score,
        nullif(late_late * days_days - late_days * late_days, 0) AS determinant,
        (late_score * days_days - days_score * late_days) / determinant AS per_late,
        (days_score * late_late - late_score * late_days) / determinant AS per_day
    FROM completed_orders
    WHERE review_score IS NOT NULL AND shipping_days IS NOT NULL
)
