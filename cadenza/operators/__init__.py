"""Reusable DataFrame operators: relational helpers, constraint checks, global orderings and per-key scans."""
