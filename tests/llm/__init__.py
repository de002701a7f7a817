"""Tests for the corpus operators. All texts, names, addresses and numbers in them are synthetic."""
