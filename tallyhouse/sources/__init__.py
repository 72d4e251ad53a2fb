"""Readers for the raw tables, wide-format sheets and delivered CSV files."""
