"""Tests for the corpus operators. All texts, labels and vectors built here are synthetic."""
