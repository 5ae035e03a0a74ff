"""Dictionary-encode a corpus into blocks that can be scanned for phrases repeatedly without re-parsing the text.

A word is keyed by a 64-bit hash of its language and its bytes, and a phrase by a hash of its words' keys.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from gradmart.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_binary,
    to_lists,
)
from gradmart.llm.words import Words, split_batches_by_size

BLOCK_BYTES = 1 << 21
# Number of consecutive blocks in a shard that form a bundle. Phrase counts are pre-aggregated per bundle.
BLOCKS_PER_BUNDLE = 8

# Phrases never span these characters.
PHRASE_DELIMITERS = ".,;:!?\n\x0b\x0c\r"
_NORMALIZATION_TABLE = bytes.maketrans(
    (ascii_uppercase + PHRASE_DELIMITERS).encode(),
    (ascii_lowercase + "\n" * len(PHRASE_DELIMITERS)).encode(),
)

# `word_keys`, `spellings` and `word_langs` describe the block's vocabulary; `lang_words` holds word counts for `langs`.
# A code is twice the word's vocabulary index, plus one if the next word follows without a phrase boundary.
_BLOCK_SCHEMA = (
    "shard int, bundle long, langs array<string>, lang_words array<long>, codes binary, word_keys binary, "
    "word_langs binary, spellings binary"
)


def encode_blocks(
    texts_df: DataFrame, shards: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Shard rows of `lang`, `lang_key` and `text` round-robin and encode about `block_bytes` of text per block."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_offset = 0
        first_bundle = TaskContext.get().partitionId() << 32
        for batch_index, batch in enumerate(
            split_batches_by_size(batches, size=shards * block_bytes)
        ):
            for first_row in range(min(shards, batch.num_rows)):
                shard = (row_offset + first_row) % shards
                bundle = (
                    first_bundle + batch_index // BLOCKS_PER_BUNDLE * shards + shard
                )
                yield _encode(
                    batch.take(np.arange(first_row, batch.num_rows, shards)),
                    shard,
                    bundle,
                )
            row_offset += batch.num_rows

    return texts_df.mapInArrow(encode_partition, _BLOCK_SCHEMA)


def _encode(batch: pa.RecordBatch, shard: int, bundle: int) -> pa.RecordBatch:
    words = Words(batch["text"], _NORMALIZATION_TABLE)
    langs = batch["lang"].dictionary_encode()
    text_indices = parent_indices(words.counts)
    lang_indices = langs.indices.to_numpy()[text_indices]
    encoded_words = pa.array(
        words.hashes + batch["lang_key"].to_numpy().view(np.uint64)[text_indices]
    ).dictionary_encode()
    word_ids = encoded_words.indices.to_numpy()
    sample_positions = np.empty(len(encoded_words.dictionary), np.int64)
    sample_positions[word_ids] = np.arange(len(word_ids))

    continues_phrase = np.ones(len(word_ids) + 1, np.int32)
    continues_phrase[words.offsets] = continues_phrase[
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    ] = 0
    # Terminate each vocabulary entry with a space, which cannot occur inside a word.
    vocab_bytes = np.append(words.data, np.uint8(0))[
        concat_ranges(
            words.starts[sample_positions], words.lengths[sample_positions] + 1
        )
    ]
    vocab_bytes[lengths_to_offsets(words.lengths[sample_positions] + 1)[1:] - 1] = ord(
        " "
    )
    arrays = {
        "codes": 2 * word_ids + continues_phrase[1:],
        "word_keys": mix64(encoded_words.dictionary.to_numpy()),
        "word_langs": lang_indices[sample_positions],
        "spellings": vocab_bytes,
    }
    list_offsets = np.array([0, len(langs.dictionary)])
    return pa.record_batch(
        {
            "shard": pa.array([shard], pa.int32()),
            "bundle": pa.array([bundle], pa.int64()),
            "langs": to_lists(langs.dictionary, list_offsets),
            "lang_words": to_lists(
                np.bincount(lang_indices, minlength=len(langs.dictionary)), list_offsets
            ),
            **{
                name: to_binary(values, np.array([0, len(values)]))
                for name, values in arrays.items()
            },
        }
    )


class SlotTable:
    """A fixed-size, zero-initialized hash table that maps phrase keys to one-byte slots and allows collisions.

    It approximates the set of frequent phrases, which grows with the corpus and would be too large to broadcast.
    Collisions only cause longer phrases to be counted early or unnecessarily; they never drop a phrase or alter a count.
    """

    def __init__(self, bits: int):
        self._bytes = np.zeros(1 << bits, np.uint8)

    def __getstate__(self) -> tuple[int, bytes]:
        return len(self._bytes), pa.compress(self._bytes, "lz4", asbytes=True)

    def __setstate__(self, state: tuple[int, bytes]) -> None:
        self._bytes = np.frombuffer(pa.decompress(state[1], state[0], "lz4"), np.uint8)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self._bytes[keys.view(np.int64) & (len(self._bytes) - 1)]

    def mark(self, slots: np.ndarray, value: int) -> bool:
        """Write `value` to the given slots that are still zero, and return whether any were updated."""
        empty_slots = slots[self._bytes[slots] == 0]
        self._bytes[empty_slots] = value
        return bool(len(empty_slots))


@dataclass(frozen=True)
class PhraseOccurrences:
    """Occurrences of phrases of one `length`, each with its start position, key and the scan where counting starts."""

    length: int
    places: np.ndarray
    keys: np.ndarray
    started: np.ndarray


class Block:
    """One output row of `encode_blocks`. Only `bundle`, `codes` and `word_keys` are required unless decoding phrases."""

    def __init__(self, row: pa.RecordBatch):
        self.row = row
        self.bundle = row["bundle"][0].as_py()
        codes = self._array("codes", np.int32)
        self._numbers = codes >> 1
        self._continues = (codes & 1).astype(bool)
        self._keys = self._array("word_keys", np.uint64)[self._numbers]

    @classmethod
    def each(cls, batches: Iterable[pa.RecordBatch]) -> Iterator["Block"]:
        return (
            cls(batch.slice(row, 1))
            for batch in batches
            for row in range(batch.num_rows)
        )

    def phrases(
        self, frequent: SlotTable, max_words: int
    ) -> Iterator[PhraseOccurrences]:
        """Yield all words, then for each length n the phrases whose (n - 1)-word prefix and suffix are both frequent.

        `frequent` maps each phrase to the first scan that started after it was found to be frequent.
        """
        occurrences = PhraseOccurrences(
            1,
            np.arange(len(self._keys)),
            self._keys,
            np.zeros(len(self._keys), np.uint8),
        )
        yield occurrences
        for length in range(2, max_words + 1):
            start_scans = frequent[occurrences.keys]
            frequent_indices = np.flatnonzero(start_scans)
            positions = occurrences.places[frequent_indices]
            start_scans = np.maximum(
                start_scans[frequent_indices], occurrences.started[frequent_indices]
            )
            prefix_indices = np.flatnonzero(
                (np.diff(positions) == 1) & self._continues[positions[:-1]]
            )
            positions = positions[prefix_indices]
            keys = mix64(
                occurrences.keys[frequent_indices[prefix_indices]] * GOLDEN_GAMMA
                + self._keys[positions + (length - 1)]
            )
            occurrences = PhraseOccurrences(
                length,
                positions,
                keys,
                np.maximum(
                    start_scans[prefix_indices], start_scans[prefix_indices + 1]
                ),
            )
            yield occurrences

    def spell(
        self, positions: np.ndarray, lengths: np.ndarray
    ) -> tuple[pa.Array, pa.Array]:
        """Decode the phrases with the given start positions and word counts, returning their languages and bytes."""
        vocab = pc.split_pattern(self.row["spellings"], b" ").flatten()
        words = to_lists(
            vocab.take(self._numbers[concat_ranges(positions, lengths)]),
            lengths_to_offsets(lengths),
        )
        langs = (
            self.row["langs"]
            .flatten()
            .take(self._array("word_langs", np.int32)[self._numbers[positions]])
        )
        return langs, pc.binary_join(words, b" ")

    def _array(self, column: str, dtype: type) -> np.ndarray:
        return np.frombuffer(self.row[column][0].as_py(), dtype)
