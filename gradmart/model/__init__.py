"""The warehouse data model: tables, dimensions, policy and measures."""
