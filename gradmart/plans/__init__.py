"""Queries over the star schema, composed as DataFrames for Spark to plan."""
