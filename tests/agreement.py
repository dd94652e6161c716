"""SQL parity test settings: each job's reference statement and column comparison rules."""

import threading
from candlemill.statements import load_statement

# These jobs register the same session-scoped views and functions, so they must run serially.
SQL_OBJECT_JOBS = {"latest_price_lookup_in_sql"}
_SQL_OBJECTS_LOCK = threading.Lock()

STATEMENT_NAMES = {
    "preview_clean_bars": "clean_daily_bars",
    "cluster_risk_profiles": "risk_profile_features",
    "latest_price_lookup_in_sql": "latest_price_lookup",
}

# Generated columns, whose values do not have to match the reference.
GENERATED_COLUMNS = {
    "cluster_risk_profiles": ["cluster_id"],
    "upsert_daily_prices": ["price_id"],
    "write_quality_log": ["quality_id", "execution_id"],
}

# Unrounded aggregates, whose last digits depend on summation order. Other columns match exactly.
UNROUNDED_COLUMNS = {
    "backtest_signals": ["final_wealth", "worst_peak_ratio", "hold_wealth"],
    "cluster_risk_profiles": ["avg_return", "volatility", "log_volume"],
    "correlated_peers": ["correlation"],
    "forecast_volatility": ["intercept", "slope", "recent_volatility", "forecast"],
    "market_beta": ["beta", "alpha", "correlation"],
    "moving_average_asof": ["moving_average"],
    "run_summary": ["avg_duration_seconds"],
    "sector_breadth": ["avg_return"],
    "stock_performance": ["avg_price", "avg_volume", "avg_daily_return"],
}
