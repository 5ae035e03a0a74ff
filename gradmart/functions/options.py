"""Business keys of answer options, which have the form `questionnaire:question:code`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ":"


def option_code(key: Column | str) -> Column:
    """Extract the code from an option key. Returns '' if the key has no third field, or null if the key is null."""
    return F.split_part(key, F.lit(SEPARATOR), F.lit(3))


def option_key(
    questionnaire: Column | str, question: str, code: Column | str
) -> Column:
    """Build an option key without normalizing its parts. Returns null if the questionnaire or code is null."""
    return F.concat(questionnaire, F.lit(f"{SEPARATOR}{question}{SEPARATOR}"), code)
