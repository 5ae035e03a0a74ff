"""Small test corpora. All text is synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.sources.inline import create_local_dataframe

Rows = list[tuple[int | None, str | None]]

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "words",
    "count",
    "score",
    "shard",
    "slot",
    "n_words",
    "claims",
    "row",
    "others",
    "length",
    "_lane",
    "a.b",
)

_SYLLABLES = "ka lo mi ne su ta vo ri pé zu bo da fi gü ho".split()


def random_words(rng: Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(count)]


def random_prose(rng: Random, count: int) -> str:
    return "".join(
        word + rng.choice([" "] * 9 + [", ", ". ", ".\n"])
        for word in random_words(rng, count)
    ).strip()


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Apply `num_edits` random edits that replace, insert or delete words."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.choice([0, 1, 1, 2])] = random_words(rng, 1)
    return " ".join(words)


def edge_case_rows() -> Rows:
    """Return rows covering null, empty, short and very long texts, duplicate texts and rows, and null and boundary IDs."""
    rng = Random(0)
    base_text = random_prose(rng, 40)
    long_text = random_prose(rng, 30_000)
    return [
        (-(2**63), base_text),
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "one"),
        (5, "ONE"),
        (6, "Émile zegt \x00 日本語 \U0001f393 <|endoftext|> it's\x1c1,5"),
        (7, long_text),
        (8, long_text + " and more"),
        (9, "x" * 20_000),
        (10, base_text),
        (10, base_text),
        (None, base_text),
        (None, None),
        (2**63 - 1, "\n  " + base_text.replace(" ", "\t") + "\r\n"),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a partitioned documents DataFrame with extra columns to expose column name collisions."""
    documents_df = create_local_dataframe(
        spark, rows, "doc_id long, text string"
    ).repartition(num_partitions, "doc_id")
    extra_columns = [
        F.lit(None).cast("string").alias("lang"),
        *(F.lit("other").alias(name) for name in CONFLICTING_COLUMNS),
    ]
    return documents_df.select("*", *extra_columns)


def split(text: str | None) -> list[bytes]:
    return (text or "").encode().split()
