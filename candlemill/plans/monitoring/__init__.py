"""Reports on the run log and the quality log."""
