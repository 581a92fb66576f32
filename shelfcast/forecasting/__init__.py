"""Daily sales forecasting per store and family, based on sales history."""
