"""Reusable DataFrame operators: reshaping, paging, graph and set operations."""
