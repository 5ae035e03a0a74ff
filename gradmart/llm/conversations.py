"""Repair conversations so that an optional system turn is followed by complete user/assistant exchanges.

A normal-length conversation is shuffled once and solved as a single block. A longer one is split into blocks, each
summarized as transition costs and ranks between four states. The summaries alone determine the optimal path's entry
state for each block. The blocks are then solved independently, with the same result as a single-block solve.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradmart.llm import edit_paths as paths
from gradmart.llm.arrays import (
    lists_to_matrix,
    matrix_to_lists,
    lengths_to_offsets,
    run_start_mask,
)
from gradmart.llm.staging import keep
from gradmart.operators.joins import lookup
from gradmart.operators.ordering import number_rows
from gradmart.operators.rows import union_all
from gradmart.sources.shipping import ship_library

BLOCK_ROWS = 4_096
# Each multiple of this many text bytes counts as an extra row, so the block limit also bounds text size.
BYTES_PER_ROW = 4_096

FAULTS = ("blank", "duplicate", "truncated")
WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_TERMINATORS = (".", "!", "?")

_STATE_BY_INITIAL = {"s": paths.SYSTEM, "u": paths.USER, "a": paths.ASSISTANT}
_ROLE_BY_STATE = (None, None, "user", "assistant")
_SUCCESSORS = np.array([-1, paths.USER, paths.ASSISTANT, paths.USER])
# Sentinel for the exit state of a conversation's last block and the role initial preceding its first block.
_NONE = -1
_MAX_EDITS_PER_ROW = 3

_EDIT_SCRIPT_SCHEMA = (
    "conv_id long, step long, edit string, cost long, turn long, given_role string, fault string, illegal boolean, "
    "role string, text string"
)
_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_AUDIT_SCHEMA = f"conv_id long, {', '.join(f'{name} long' for name in _COUNT_COLUMNS)}, audit string, repaired_sha256 string"


def repair_conversations(turns: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Compute the minimum-cost edit script for each conversation in `turns` (`conv_id`, `turn`, `role`, `text`).

    Returns one row per `edit`, sequenced by `step` within a `conv_id`: K keeps a turn (cost 0), R reassigns its role to
    user or assistant (2), D deletes it (3) and I inserts an empty turn (2). Ties go to the lexicographically smallest
    script. `role` and `text` hold the repaired turn, so the non-D rows form the repaired conversation. `turn`,
    `given_role` and `fault` describe the input row, and `illegal` flags an invalid transition from the previous role.
    A 'blank' turn or a 'duplicate' of an earlier one is always deleted; a 'truncated' turn, which lacks a sentence
    terminator, costs 1 extra if retained. Roles are identified by their first letter.

    Null roles and texts are treated as empty strings. Null turn numbers sort first, and rows with the same number are
    ordered by role and text, so a repeated row is a duplicate. Rows with a null `conv_id` are dropped. Other columns
    are ignored, and empty input gives empty output. Texts and conversations of any length are processed in full: no
    task holds more than one batch plus one block of `block_rows`.
    """
    return union_all(_build_edit_scripts(turns, block_rows))


def audit_conversations(
    turns: DataFrame, expected: DataFrame | None = None, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Summarize the faults and edits from `repair_conversations` per conversation, with the same edge-case handling.

    `gaps` counts missing turn numbers, capped at the maximum long value. `blank`, `duplicate`, `truncated` and
    `illegal` are row counts. `cost` is the total edit cost, `audit` is the sequence of edit codes, and
    `repaired_sha256` is the digest of the repaired `role:text` lines. A `conv_id` in `expected` with no rows gets zero
    counts and the digest of an empty string.

    The digest must be computed sequentially, so a long conversation's final script is streamed through a single task.
    """
    single_block, *multi_block = _build_edit_scripts(turns, block_rows)
    scripts = [
        single_block,
        *(
            df.repartition("conv_id").sortWithinPartitions("conv_id", "step")
            for df in multi_block
        ),
    ]
    line = F.concat_ws(":", "role", "text").cast("binary")
    columns = ["conv_id", "edit", "cost", "turn", "fault", "illegal", line]
    audits = union_all(
        script.select(*columns).mapInArrow(_audit_batches, _AUDIT_SCHEMA)
        for script in scripts
    )
    if expected is None:
        return audits
    expected_ids = expected.select(F.col("conv_id").cast("long")).dropna().distinct()
    defaults = dict.fromkeys(_COUNT_COLUMNS, 0) | {
        "audit": "",
        "repaired_sha256": sha256().hexdigest(),
    }
    return expected_ids.join(audits, "conv_id", "full").fillna(defaults)


def _build_edit_scripts(turns: DataFrame, block_rows: int) -> list[DataFrame]:
    """Return edit scripts for single-block conversations (co-located and sorted), then for any multi-block ones."""
    ship_library(turns.sparkSession)
    numeric_cols = (
        F.col(name).cast("long").alias(name) for name in ("conv_id", "turn")
    )
    string_cols = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    df = turns.select(*numeric_cols, *string_cols).where(F.col("conv_id").isNotNull())
    sizes = df.groupBy("conv_id").agg(F.sum(_row_weight()).alias("size"))
    long_conversations = keep(
        sizes.where(F.col("size") > block_rows), "long-conversations"
    )
    if long_conversations.isEmpty():
        block_dfs = [_as_single_blocks(df)]
    else:
        sized = lookup(df, long_conversations, ["conv_id"], probe=df)
        is_long = F.col("size").isNotNull()
        block_dfs = [
            _as_single_blocks(sized.where(~is_long)),
            _as_chained_blocks(sized.where(is_long), block_rows),
        ]
    columns = [
        "conv_id",
        "block",
        "entry",
        "exit",
        "before",
        "turn",
        "role",
        "text",
        "initial",
        "fault",
        "kind",
    ]
    return [
        block_df.select(*columns).mapInArrow(_edit, _EDIT_SCRIPT_SCHEMA)
        for block_df in block_dfs
    ]


def _row_weight() -> Column:
    return 1 + F.expr(f"octet_length(text) div {BYTES_PER_ROW}")


def _classify_turns(df: DataFrame, is_duplicate: Column) -> DataFrame:
    """Add each row's role `initial`, its first matching `fault`, and the `kind` derived from both."""
    last_char = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = (
        F.when(last_char == "", "blank")
        .when(is_duplicate, "duplicate")
        .when(~last_char.isin(*SENTENCE_TERMINATORS), "truncated")
    )
    role_states = (
        F.when(F.col("role").startswith(letter), state)
        for letter, state in _STATE_BY_INITIAL.items()
    )
    df = df.withColumns(
        {"fault": fault, "initial": F.coalesce(*role_states, F.lit(paths.OTHER))}
    )
    kind_offset = F.when(F.col("fault").isNull(), 0).when(
        F.col("fault") == "truncated", paths.TRUNCATED
    )
    return df.withColumn(
        "kind", F.coalesce(F.col("initial") + kind_offset, F.lit(paths.UNUSABLE))
    )


def _as_single_blocks(df: DataFrame) -> DataFrame:
    occurrence = F.row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    )
    classified = _classify_turns(
        df.repartition("conv_id").withColumn("saying", occurrence), F.col("saying") > 1
    )
    boundaries = {"block": 0, "entry": paths.START, "exit": _NONE, "before": _NONE}
    sorted_df = classified.sortWithinPartitions(
        "conv_id", "turn", "role", "text", "saying"
    )
    return sorted_df.withColumns(
        {name: F.lit(value).cast("long") for name, value in boundaries.items()}
    )


def _as_chained_blocks(df: DataFrame, block_rows: int) -> DataFrame:
    """Split long conversations into blocks, each identified by the global `position` of its first row."""
    # A unique tiebreaker as the last sort key lets even a run of identical rows be split across tasks.
    with_row_id = df.withColumn("copy", F.monotonically_increasing_id())
    numbered = number_rows(
        with_row_id,
        [*map(F.col, ("conv_id", "turn", "role", "text", "copy"))],
        "position",
    )
    numbered = numbered.withColumn("digest", F.sha2("text", 256))
    dedup_keys = ["conv_id", "role", "digest"]
    first_seen = numbered.groupBy(*dedup_keys).agg(
        F.min("position").alias("first_said")
    )
    numbered = _classify_turns(
        lookup(numbered, first_seen, dedup_keys, probe=numbered),
        F.col("position") > F.col("first_said"),
    )

    running_weight = F.sum(_row_weight()).over(
        Window.partitionBy("conv_id", "stretch").orderBy("position")
    )
    numbered = numbered.withColumn("stretch", F.expr(f"position div {block_rows}"))
    numbered = numbered.withColumn("part", F.ceil(running_weight / block_rows))
    block_id = F.min("position").over(Window.partitionBy("conv_id", "stretch", "part"))
    blocks = keep(
        numbered.withColumn("block", block_id).drop("copy", "digest"),
        "conversation-blocks",
    )

    sorted_rows = F.sort_array(
        F.collect_list(F.struct("position", "kind", "initial"))
    ).alias("rows")
    block_kinds = blocks.groupBy("conv_id", "block").agg(sorted_rows)
    block_kinds = block_kinds.select(
        "conv_id",
        "block",
        F.element_at("rows", -1)["initial"].alias("last"),
        "rows.kind",
    )
    summaries = block_kinds.mapInArrow(
        _summarize_blocks,
        "conv_id long, block long, last int, cost array<long>, rank array<long>",
    )
    boundaries = summaries.groupBy("conv_id").applyInArrow(
        _chain_blocks, "block long, entry long, exit long, before long"
    )
    return (
        blocks.join(boundaries, "block")
        .repartition("block")
        .sortWithinPartitions("position")
    )


def _summarize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk_size = 16
    for blocks in (
        batch.slice(i, chunk_size)
        for batch in batches
        for i in range(0, batch.num_rows, chunk_size)
    ):
        kinds, lengths = (
            pc.list_flatten(blocks["kind"]).to_numpy(),
            pc.list_value_length(blocks["kind"]).to_numpy(),
        )
        cost, rank = (
            matrices.reshape(len(lengths), -1)
            for matrices in paths.summarize_segments(kinds, lengths)
        )
        metadata = blocks.drop_columns(["kind"])
        yield metadata.append_column("cost", matrix_to_lists(cost)).append_column(
            "rank", matrix_to_lists(rank)
        )


def _chain_blocks(summaries: pa.Table) -> pa.Table:
    summaries = summaries.sort_by("block")
    cost, rank = (
        lists_to_matrix(summaries[name]).reshape(-1, paths.STATES, paths.STATES)
        for name in ("cost", "rank")
    )
    entry_states = paths.chain_segments(cost, rank)
    exit_states = np.append(entry_states[1:], _NONE)
    preceding_roles = np.append(_NONE, summaries["last"].to_numpy()[:-1])
    return pa.table(
        {
            "block": summaries["block"],
            "entry": entry_states,
            "exit": exit_states,
            "before": preceding_roles,
        }
    )


def _align_batches_to_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches aligned to block boundaries, each with the start indices of its blocks."""
    pending = []
    for batch in filter(len, batches):
        (rows,) = pa.Table.from_batches([*pending, batch]).combine_chunks().to_batches()
        starts = np.flatnonzero(
            run_start_mask(rows["conv_id"].to_numpy())
            | run_start_mask(rows["block"].to_numpy())
        )
        if len(starts) > 1:
            yield rows.slice(0, starts[-1]), starts[:-1]
        pending = [rows.slice(starts[-1])]
    for rows in pending:
        yield rows, np.zeros(1, np.int64)


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, starts in _align_batches_to_blocks(batches):
        block_ids, entry_states, exit_states, preceding_roles = (
            batch[name].to_numpy()[starts]
            for name in ("block", "entry", "exit", "before")
        )
        lengths = np.diff(starts, append=batch.num_rows)
        is_last = exit_states == _NONE
        kinds = np.insert(
            batch["kind"].to_numpy(), (starts + lengths)[is_last], paths.CLOSING
        )
        edits = paths.RankedPaths(
            kinds, lengths + is_last, np.where(is_last, paths.START, exit_states)
        ).walk(entry_states)

        roles = batch["initial"].to_numpy()
        lagged_roles = np.roll(roles, 1)
        lagged_roles[starts] = preceding_roles
        batch = batch.append_column(
            "illegal",
            pa.array((lagged_roles != _NONE) & (_SUCCESSORS[lagged_roles] != roles)),
        )
        block_idx = edits["stretch"]
        is_insert = edits["edit"] == paths.INSERT
        input_rows = batch.take(
            pa.array(
                edits["row"] - lengths_to_offsets(is_last)[block_idx], mask=is_insert
            )
        )
        assigned_roles = pa.array(_ROLE_BY_STATE).take(edits["state"])
        yield pa.record_batch(
            {
                "conv_id": batch["conv_id"].take(starts[block_idx]),
                "step": _MAX_EDITS_PER_ROW * block_ids[block_idx] + edits["step"],
                "edit": pa.array(paths.EDITS).take(edits["edit"]),
                "cost": edits["cost"],
                "turn": input_rows["turn"],
                "given_role": input_rows["role"],
                "fault": input_rows["fault"],
                "illegal": input_rows["illegal"].fill_null(False),
                "role": pc.if_else(
                    is_insert | (edits["edit"] == paths.REROLE),
                    assigned_roles,
                    input_rows["role"],
                ),
                "text": input_rows["text"].fill_null(""),
            }
        )


def _audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edits = (
        edit
        for batch in batches
        for edit in zip(*(column.to_pylist() for column in batch.columns))
    )
    audits = (
        {"conv_id": conv_id, **_audit_edit_script(script)}
        for conv_id, script in groupby(edits, itemgetter(0))
    )
    while chunk := list(islice(audits, 1_000)):
        yield pa.RecordBatch.from_pylist(chunk)


def _audit_edit_script(script: Iterable[tuple]) -> dict:
    counts = Counter()
    edit_codes = bytearray()
    digest = sha256()
    separator = b""
    last_turn = None
    for _, edit, cost, turn, fault, illegal, line in script:
        edit_codes += edit.encode()
        counts["cost"] += cost
        counts["illegal"] += illegal
        counts[fault] += 1
        if turn is not None:
            counts["gaps"] += 0 if last_turn in (None, turn) else turn - last_turn - 1
            last_turn = turn
        if edit != paths.EDITS[paths.DELETE]:
            digest.update(separator + line)
            separator = b"\n"
    totals = {name: min(counts[name], 2**63 - 1) for name in _COUNT_COLUMNS}
    return totals | {
        "audit": edit_codes.decode(),
        "repaired_sha256": digest.hexdigest(),
    }
