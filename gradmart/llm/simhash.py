"""64-bit SimHash fingerprints of word windows, and join keys for finding all matches within a Hamming radius.

A fingerprint bit is set if it is set in more than half of the word hashes. Everything here is a Spark expression.
A window's 64 counters are bit-sliced: stored as a list of 64-bit planes, least significant first, so that a few
bitwise operations add all of them at once.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations, zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_BLOCKS = 4
BLOCK_BITS = 64 // NUM_BLOCKS

# Maps each supported window size to its stride, both in words.
STRIDES = {1: 1, 2: 1, 3: 1, 4: 2, 6: 2, 8: 4}
STRIDES |= {steps * stride: stride for stride in (4, 8, 16, 32) for steps in (3, 4, 5)}


def window_size(word_count: Column) -> Column:
    """Return the largest size for which a passage of `word_count` words contains a full window at any offset."""
    return F.greatest(
        *(
            F.when(word_count >= size + stride - 1, size)
            for size, stride in STRIDES.items()
        )
    )


def simhash(words: Column) -> Column:
    """Compute the SimHash fingerprint of an array of words."""
    bits = F.sequence(F.lit(63), F.lit(0), F.lit(-1))
    counts = F.aggregate(
        F.transform(words, lambda word: F.xxhash64(word)),
        F.array_repeat(F.lit(0), 64),
        lambda acc, word_hash: F.zip_with(
            acc, bits, lambda count, bit: count + F.getbit(word_hash, bit)
        ),
    )
    return F.aggregate(
        counts,
        F.lit(0).cast("long"),
        lambda acc, count: F.shiftleft(acc, 1).bitwiseOR(
            (2 * count > F.size(words)).cast("long")
        ),
    )


def window_fingerprints(df: DataFrame, stride_by_size: Mapping[int, int]) -> DataFrame:
    """Explode each row into one row per window of `words`, adding its `size`, `position` and `fingerprint`.

    Each window spans a few strides, so windows with the same start share their partial sums.
    """
    passthrough_columns = df.columns
    max_stride = max(stride_by_size.values())
    step_counts = sorted({size // stride for size, stride in stride_by_size.items()})
    planes = [f"plane_{plane}" for plane in range(max_stride.bit_length())]
    df = _counts_per_stride(df, stride_by_size, planes)
    df = df.withColumn("step", F.explode(F.sequence(F.lit(0), F.size(planes[-1]))))

    total_columns = []
    for steps in range(1, step_counts[-1] + 1):
        counts = {
            f"next_{plane}": F.coalesce(
                F.get(plane, F.col("step") + (steps - 1)), F.lit(0)
            )
            for plane in planes
        }
        sum_planes = _add_bit_sliced(
            [*map(F.col, total_columns)], [*map(F.col, counts)]
        )[: (steps * max_stride).bit_length()]
        total_columns = [f"total_{plane}" for plane in range(len(sum_planes))]
        df = df.withColumns(counts).withColumns(dict(zip(total_columns, sum_planes)))
        df = df.withColumn(
            f"after_{steps}",
            _exceeds([*map(F.col, total_columns)], steps * max_stride // 2),
        )

    is_valid_window = (F.getbit("wanted", F.col("steps")) == 1) & (
        F.col("step") + F.col("steps") <= F.size(planes[-1])
    )
    fingerprint = F.coalesce(
        *(
            F.when(F.col("steps") == steps, F.col(f"after_{steps}"))
            for steps in step_counts
        )
    )
    return (
        df.withColumn("steps", F.explode(F.lit(step_counts)))
        .where(is_valid_window)
        .select(
            *passthrough_columns,
            (F.col("steps") * F.col("stride")).alias("size"),
            (F.col("step") * F.col("stride")).alias("position"),
            fingerprint.alias("fingerprint"),
        )
    )


def with_block_keys(windows: DataFrame, radius: int = 0) -> DataFrame:
    """Explode each window into one row per lookup or index `key`, derived from its `size` and `fingerprint`.

    Two fingerprints within `radius` bits differ by at most `radius // NUM_BLOCKS` bits in at least one block (Norouzi
    et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012). So if one side enumerates every such
    variant of its blocks and the other only the exact blocks, an equi-join on `key` finds every match.
    """
    block = F.expr(
        f"shiftright(fingerprint, block * {BLOCK_BITS}) & {(1 << BLOCK_BITS) - 1}"
    )
    key = F.shiftleft(
        F.col("size") * NUM_BLOCKS + F.col("block"), BLOCK_BITS
    ).bitwiseOR(block)
    keyed_df = (
        windows.withColumn("block", F.explode(F.lit(list(range(NUM_BLOCKS)))))
        .withColumn("key", key)
        .drop("block")
    )
    if radius < NUM_BLOCKS:
        return keyed_df
    flip_masks = [
        sum(1 << bit for bit in bits)
        for count in range(radius // NUM_BLOCKS + 1)
        for bits in combinations(range(BLOCK_BITS), count)
    ]
    variants_df = keyed_df.withColumn(
        "flip", F.explode(F.from_json(F.lit(str(flip_masks)), "array<long>"))
    )
    return variants_df.withColumn("key", F.col("key").bitwiseXOR(F.col("flip"))).drop(
        "flip"
    )


def _counts_per_stride(
    df: DataFrame, stride_by_size: Mapping[int, int], planes: Sequence[str]
) -> DataFrame:
    """Explode each row into one row per `stride`, with the bit counts of each stride-sized word group in `planes`.

    `wanted` is a bitmask of the requested window lengths, in strides. Counts are built by repeatedly doubling the
    stride. Counts for smaller strides are scaled up to the largest by leaving the low planes null, so that one
    expression handles all strides in a single pass.
    """
    passthrough_columns = df.columns
    strides = sorted(set(stride_by_size.values()))
    count_columns = {1: ["counts_1_0"]}
    df = df.withColumn(
        "counts_1_0", F.transform("words", lambda word: F.xxhash64(word))
    )
    while (stride := max(count_columns)) < strides[-1]:
        count_columns[2 * stride] = [
            f"counts_{2 * stride}_{plane}"
            for plane in range(len(count_columns[stride]) + 1)
        ]
        df = df.withColumns(
            dict(zip(count_columns[2 * stride], _pair_sums(count_columns[stride])))
        )

    stride_structs = []
    for stride in strides:
        scaled = [F.lit(None).cast("array<long>")] * (
            len(planes) - len(count_columns[stride])
        ) + [*map(F.col, count_columns[stride])]
        length_mask = sum(
            1 << size // stride
            for size in stride_by_size
            if stride_by_size[size] == stride
        )
        fields = {
            "stride": F.lit(stride),
            "wanted": F.lit(length_mask),
            **dict(zip(planes, scaled)),
        }
        stride_structs.append(
            F.struct(*(value.alias(name) for name, value in fields.items()))
        )
    return df.select(*passthrough_columns, F.inline(F.array(*stride_structs)))


def _pair_sums(planes: Sequence[str]) -> list[Column]:
    """Sum adjacent pairs in arrays of bit-sliced counts, halving their length. An unpaired last element is dropped."""
    num_pairs = F.shiftright(F.size(planes[0]), 1)
    even_indices = F.slice(F.sequence(F.lit(0), 2 * num_pairs, F.lit(2)), 1, num_pairs)

    def get_counts(index: Column) -> list[Column]:
        return [F.get(plane, index) for plane in planes]

    def build_sum_plane(plane: int) -> Column:
        return F.transform(
            even_indices,
            lambda i: _add_bit_sliced(get_counts(i), get_counts(i + 1))[plane],
        )

    return [build_sum_plane(plane) for plane in range(len(planes) + 1)]


def _add_bit_sliced(left: Sequence[Column], right: Sequence[Column]) -> list[Column]:
    """Add two bit-sliced counts with a ripple-carry adder."""
    sum_planes, carry = [], None
    for pair in zip_longest(left, right):
        digit, *addends = (plane for plane in (*pair, carry) if plane is not None)
        carry = None
        for addend in addends:
            overflow = digit.bitwiseAND(addend)
            digit, carry = digit.bitwiseXOR(addend), (
                overflow if carry is None else carry.bitwiseOR(overflow)
            )
        sum_planes.append(digit)
    return sum_planes if carry is None else [*sum_planes, carry]


def _exceeds(planes: Sequence[Column], threshold: int) -> Column:
    """Return a mask of the bits whose bit-sliced count is greater than `threshold`."""
    mask = F.lit(0).cast("long")
    for bit, plane in enumerate(planes):
        mask = mask.bitwiseAND(plane) if threshold >> bit & 1 else mask.bitwiseOR(plane)
    return mask
