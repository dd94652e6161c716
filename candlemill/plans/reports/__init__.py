"""Reports and lookups on the stored prices and indicators."""
