WITH differing AS ((FROM mart EXCEPT ALL FROM changed_mart) UNION ALL (FROM changed_mart EXCEPT ALL FROM mart))
SELECT m.*,
       EXISTS (
           FROM differing d
           WHERE (d.id, d.date, d.store_nbr, d.family, d.onpromotion, d.sales)
               IS NOT DISTINCT FROM (m.id, m.date, m.store_nbr, m.family, m.onpromotion, m.sales)
       ) AS changed
FROM changed_mart m
