"""Text preprocessing for LLM training: filtering, deduplication, decontamination, tokenization and search.

Operators take and return DataFrames. `gradmart.llm.jobs` runs each one on the tables in a directory.
Nothing else in gradmart depends on this package.
"""
