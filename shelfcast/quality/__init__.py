"""Data quality checks that report where the feeds violate the mart's assumptions."""
