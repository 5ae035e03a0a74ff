"""Tokenize text on executors using a tokenizer file from the `tokenizers` library."""

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gradmart.llm.arrays import lengths_to_offsets, concat_ranges
from gradmart.sources.shipping import ship_library

# Token ids are serialized with this dtype.
ID_TYPE = np.dtype("<u4")
# Memory budget per worker process for caching the token ids of words.
CACHE_BYTES = 32 << 20

_TEXTS_PER_CALL = 1_024
_ID_LISTS = pa.list_(pa.uint32())

# A plain word is a run of these letters, optionally followed by these punctuation marks.
_LETTERS = "".join(
    letter
    for letter in map(chr, [*range(0x41, 0x7B), *range(0xC0, 0x100)])
    if letter.isalpha()
)
_MARKS = ".,;:!?*#$%&"
_PROBE_TEXT = " ".join(
    [
        " It's 12 3 ,, . a\nb\t\tc \r\nd\x0be\x0cf ",
        _LETTERS + _MARKS,
        *_LETTERS,
        *(f"Word{mark}" for mark in _MARKS),
    ]
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "name the folder of the vocabulary files, or set TOKENIZER_DIR"
        )
    return os.path.join(folder, name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer definition so executors need no copy of the file. Its size scales with the vocabulary."""
    ship_library(spark)
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> "Encoder":
    """Return the per-process encoder, whose cache is reused across tasks."""
    return Encoder(definition)


class Encoder:
    """Encodes texts to the same ids as the `tokenizers` library, without special tokens, truncation or padding.

    Many tokenizers drop whitespace, ignore case, and split letters from punctuation. A word's ids then do not depend
    on context, so each distinct word is encoded only once, which is ten times faster. A probe text covers all of
    those cases. If encoding it word by word changes the ids, the encoder falls back to encoding whole texts.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._parts = pa.array([], pa.string())
        self._ids = self._ask(self._parts)
        pre_tokenizer = self._tokenizer.pre_tokenizer
        probe = pa.array([_PROBE_TEXT])
        # Map each letter to the pre-tokenized form that the model expects.
        self._alphabet = {
            ord(letter): pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in _LETTERS
            if pre_tokenizer
        }
        self._goes_by_word = np.array_equal(
            self._encode_words(probe)[0], self._ask(probe).flatten()
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the per-text offsets."""
        texts = texts.cast(pa.string()).fill_null("")
        if self._goes_by_word:
            ids, offsets = self._encode_words(texts)
        else:
            id_lists = self._ask(texts)
            ids = id_lists.flatten().to_numpy()
            offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        return np.insert(ids, offsets[1:], end_id).astype(
            ID_TYPE, copy=False
        ), offsets + np.arange(len(offsets))

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        parts = _split_trailing_punctuation(words.dictionary).dictionary_encode()
        id_lists = self._ids_of(parts.dictionary).take(parts.indices)
        word_offsets = id_lists.offsets.to_numpy()[::2]
        word_indices = words.indices.to_numpy()
        lengths = np.diff(word_offsets)[word_indices]
        ids = id_lists.values.to_numpy()[
            concat_ranges(word_offsets[word_indices], lengths)
        ]
        return (
            ids,
            lengths_to_offsets(lengths)[
                lengths_to_offsets(word_lists.value_lengths().to_numpy())
            ],
        )

    def _ids_of(self, parts: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct word parts in the cache, encoding and caching any misses."""
        while self._parts.nbytes + self._ids.nbytes > CACHE_BYTES:
            # Evict the newest entries, since frequent parts tend to be cached first.
            num_retained = len(self._parts) * 3 // 4
            self._parts, self._ids = (
                self._parts[:num_retained],
                self._ids[:num_retained],
            )
        part_indices = (
            pc.index_in(self._parts, value_set=parts).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(parts), -1)
        cache_indices[part_indices[part_indices >= 0]] = np.flatnonzero(
            part_indices >= 0
        )

        misses = np.flatnonzero(cache_indices < 0)
        is_alpha = _is_letters(parts.take(misses)).to_numpy(zero_copy_only=False)
        alpha = misses[is_alpha]
        non_alpha = misses[~is_alpha]
        cache_indices[np.append(alpha, non_alpha)] = len(self._parts) + np.arange(
            len(misses)
        )
        alpha = parts.take(alpha)
        non_alpha = parts.take(non_alpha)
        self._ids = pa.concat_arrays(
            [
                self._ids[: len(self._parts)],
                self._ask_model(alpha),
                self._ask(non_alpha),
            ]
        )
        self._parts = pa.concat_arrays([self._parts, alpha, non_alpha])
        return self._ids.take(cache_indices)

    def _ask(self, texts: pa.Array) -> pa.ListArray:
        id_lists = [pa.array([], _ID_LISTS)]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            chunk = texts[start : start + _TEXTS_PER_CALL].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                chunk, add_special_tokens=False
            )
            id_lists.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LISTS)
            )
        return pa.concat_arrays(id_lists)

    def _ask_model(self, words: pa.Array) -> pa.ListArray:
        """Pass lowercase alphabetic words straight to the model, skipping the slower normalization and splitting."""
        tokenize = self._tokenizer.model.tokenize
        pre_tokens = (word.translate(self._alphabet) for word in words.to_pylist())
        return pa.array(
            [[token.id for token in tokenize(word)] for word in pre_tokens], _ID_LISTS
        )


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each plain word into lowercased letters and trailing punctuation. Pair other words with an empty string."""
    stems = pc.ascii_rtrim(words, _MARKS)
    is_plain = _is_letters(stems)
    bases = pc.if_else(is_plain, pc.utf8_lower(stems), words)
    suffixes = pc.if_else(is_plain, pc.utf8_ltrim(words, _LETTERS), "")
    return pa.concat_arrays([bases, suffixes]).take(
        np.arange(2 * len(words)).reshape(2, -1).T.ravel()
    )


def _is_letters(texts: pa.Array) -> pa.BooleanArray:
    return pc.and_(
        pc.not_equal(texts, ""), pc.equal(pc.utf8_ltrim(texts, _LETTERS), "")
    )
