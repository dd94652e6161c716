"""Stock screens, statistics and models over the full price history."""
