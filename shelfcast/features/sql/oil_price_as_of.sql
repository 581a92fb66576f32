WITH quotes AS (
    SELECT date AS price_date, max(dcoilwtico) AS oil_price FROM oil WHERE date IS NOT NULL AND isfinite(dcoilwtico) GROUP BY date
),
latest AS (
    SELECT date, max(price_date) AS price_date FROM (SELECT DISTINCT date FROM sales) JOIN quotes ON price_date <= date GROUP BY date
)
SELECT id, date, store_nbr, family, price_date, oil_price, (date - price_date)::INT AS price_age_days
FROM sales LEFT JOIN latest USING (date) LEFT JOIN quotes USING (price_date)
