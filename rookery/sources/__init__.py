"""Readers for input tables and landed responses, and management of the stored tables."""
