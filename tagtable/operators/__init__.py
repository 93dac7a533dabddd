"""Reusable DataFrame transformations: keyed writes, lookups, and skew-tolerant joins and scans."""
