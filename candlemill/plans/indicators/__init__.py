"""Full and incremental computation of technical indicators."""
