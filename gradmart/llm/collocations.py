"""Mine collocations: frequent phrases whose parts co-occur far more often than expected by chance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradmart.llm.phrase_counts import count_phrases
from gradmart.operators.joins import lookup

SCORE_SCALE = 1_000
# Phrases are first ranked within this many hash buckets, so the final per-language ranking sees only each top K.
RANKING_BUCKETS = 256


def mine_collocations(
    documents: DataFrame, top: int = 2_000, **count_options: int
) -> DataFrame:
    """Return the `top` multi-word phrases per language: `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n`, `score`.

    `count_options` are passed to `count_phrases`, which defines phrases and edge-case handling. A phrase occurs `a`
    times in the language's `n` words. Each two-way split has parts with counts `l` and `r` and scores exactly
    floor(1000 a n / (l r)). The minimum score is used, with ties going to the first split. Phrases that occur only
    inside one longer frequent phrase are excluded. Ranks start at 1 and are unique, ordered by score and `a`
    descending, then by the phrase's bytes.
    """
    return rank_collocations(*count_phrases(documents, **count_options), top)


def rank_collocations(
    phrases: DataFrame, word_totals: DataFrame, top: int
) -> DataFrame:
    """Rank the output of `count_phrases` as described in `mine_collocations`.

    The 38-digit decimal arithmetic supports up to 3e17 words per language.
    """
    candidates = phrases.where(F.col("length") > 1).withColumn(
        "words", F.split("phrase", " ")
    )
    # Counts never increase as a phrase grows, so checking one-word extensions finds every subsumed phrase.
    subphrases = F.array(*(_part(start, F.col("length") - 1) for start in (1, 2)))
    subsumed = candidates.where(F.col("length") > 2).select(
        "lang", F.explode(subphrases).alias("phrase"), "count"
    )
    candidates = candidates.join(
        subsumed.distinct(), ["lang", "phrase", "count"], "left_anti"
    )

    split_pos = F.col("cut")
    splits = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1))
    )
    parts = {
        "l": _part(1, split_pos),
        "r": _part(split_pos + 1, F.col("length") - split_pos),
    }
    part_cols = (part.alias(f"{side}_part") for side, part in parts.items())
    scored = splits = splits.select(
        "lang", "phrase", F.col("count").alias("a"), split_pos, *part_cols
    )
    for side in parts:
        counts = phrases.select(
            "lang", F.col("phrase").alias(f"{side}_part"), F.col("count").alias(side)
        )
        scored = lookup(scored, counts, ["lang", f"{side}_part"], probe=splits)
    scored = lookup(scored, word_totals.toDF("lang", "n"), ["lang"], probe=splits)

    score = F.expr(
        f"(a::decimal(38, 0) * n * {SCORE_SCALE}) div (l::decimal(38, 0) * r)"
    ).alias("score")
    min_scores = scored.groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct(score, split_pos, "l", "r")).alias("weakest")
    )
    ranked = min_scores.select("lang", "phrase", "a", "n", "weakest.*")
    for partition_cols in (
        ["lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_BUCKETS))],
        ["lang"],
    ):
        window = Window.partitionBy(*partition_cols).orderBy(
            F.desc("score"), F.desc("a"), "phrase"
        )
        ranked = ranked.withColumn("rank", F.row_number().over(window)).where(
            F.col("rank") <= top
        )
    return ranked.select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def _part(start: Column | int, length: Column) -> Column:
    return F.array_join(
        F.slice("words", F.lit(start).cast("int"), length.cast("int")), " "
    )
