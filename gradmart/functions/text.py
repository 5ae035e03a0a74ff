"""Normalization and matching for user-entered text."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_ignore_case(text: Column, substring: str) -> Column:
    """Check for a literal substring. Matching is Unicode-aware, case-insensitive and accent-sensitive."""
    escaped = "".join(
        char if char.isalnum() else f"\\x{{{ord(char):x}}}" for char in substring
    )
    return text.rlike(f"(?iu){escaped}")


def normalize_ascii_name(name: Column | str) -> Column:
    """Strip everything except ASCII letters and digits from a name, then lowercase it."""
    return F.translate(
        F.regexp_replace(name, "[^A-Za-z0-9]", ""), ascii_uppercase, ascii_lowercase
    )


def normalize_person_name(name: Column | str) -> Column:
    """Strip everything except Unicode letters and digits, then apply a case- and accent-insensitive collation."""
    return F.collate(F.regexp_replace(name, r"[^\p{L}\p{N}]", ""), "UNICODE_CI_AI")
