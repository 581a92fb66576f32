SELECT file_id, id, date_text AS date, store_nbr, family, d.sales, onpromotion FROM delivered_sales d
