"""Retail feature mart, baseline sales model and supporting jobs, built on PySpark."""
