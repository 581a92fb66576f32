"""Model monitoring: run log health, quality trends and input drift."""
