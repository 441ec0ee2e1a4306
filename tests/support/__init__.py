"""Shared test helpers: row comparison, input data builders and brute-force reference implementations."""
