WITH pairs AS (
    SELECT family, feature, CASE WHEN isfinite(value) THEN value END AS x, CASE WHEN isfinite(value) THEN target END AS y
    FROM (
        SELECT family, ln(1 + m.sales) AS target,
               unnest(['onpromotion', 'store_transactions', 'oil_price',
                       'is_national_holiday', 'is_regional_holiday', 'is_local_holiday']) AS feature,
               unnest([onpromotion, store_transactions, oil_price,
                       is_national_holiday::INT, is_regional_holiday::INT, is_local_holiday::INT]) AS value
        FROM mart m WHERE family IS NOT NULL AND isfinite(m.sales) AND m.sales > -1
    )
)
SELECT family, feature, count(x) AS n,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS correlation,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN regr_slope(y, x) END AS slope
FROM pairs GROUP BY family, feature
