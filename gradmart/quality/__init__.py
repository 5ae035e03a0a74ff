"""Data quality checks for the star schema's unenforced constraints."""
