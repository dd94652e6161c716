"""Dashboard datasets and CSV export."""
