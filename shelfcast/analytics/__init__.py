"""Analysis of sales drivers: promotions, holidays, seasonality, locations and store segments."""
