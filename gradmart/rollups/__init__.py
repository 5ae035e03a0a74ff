"""Materialized aggregates that serve dashboard queries without scanning the fact tables."""
