SELECT store_nbr, date,
       bool_or(locale = 'National') AS is_national_holiday,
       bool_or(locale = 'Regional') AS is_regional_holiday,
       bool_or(locale = 'Local') AS is_local_holiday,
       list_sort(list_distinct(list(h.type))) AS holiday_types,
       bool_and(coalesce(lower(transferred) = 'true', false)) AS all_transferred
FROM shops JOIN holidays h
  ON locale = 'National' OR (locale = 'Regional' AND locale_name = state) OR (locale = 'Local' AND locale_name = city)
WHERE store_nbr IS NOT NULL AND date IS NOT NULL
GROUP BY store_nbr, date
