"""Warehouse loading: the daily job, its individual load steps, and installation."""
