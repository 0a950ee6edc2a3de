"""Operators: changelog, layers and joins, metrics and reports, quality checks, audits."""
