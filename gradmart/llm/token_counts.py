"""Count the tokens in a corpus under a unigram vocabulary, without materializing the tokens."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gradmart.llm.arrays import lengths_to_offsets, row_sums
from gradmart.llm.documents import replace_invalid_utf8, select_texts
from gradmart.llm.unigram import COST_SCALE, WORD_START, UnigramModel
from gradmart.llm.words import split_batches_by_size
from gradmart.sources.shipping import ship_library

# Target bytes of text per batch. The distinct words in a batch share one trie.
TRIE_BYTES = 1 << 24


def count_tokens(
    documents: DataFrame, log_probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `n_tokens` and the `log_probability` of its most likely segmentation.

    Text is pre-tokenized on ASCII whitespace, and each word is prefixed with the word-start marker. Each task segments
    its distinct pre-tokens in a trie and sums the counts per document, so no shuffle is needed. Bytes not covered by
    any piece fall back to one token each. Ties go to the segmentation with the fewest tokens.

    Null or empty text yields zeros. Every row is counted, including those with a null or duplicate `doc_id`. Other
    columns are ignored, empty input yields empty output, and texts and words are never truncated.
    """
    ship_library(documents.sparkSession)
    model_bc = documents.sparkSession.sparkContext.broadcast(
        UnigramModel(log_probabilities)
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, size=TRIE_BYTES):
            word_lists = pc.ascii_split_whitespace(batch["text"].cast(pa.string()))
            words = word_lists.flatten().dictionary_encode()
            offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
            # Leading or trailing whitespace produces an empty word. Leave it unprefixed so it adds no tokens.
            prefixes = pc.if_else(pc.equal(words.dictionary, ""), "", WORD_START)
            token_counts, costs = model_bc.value.segment(
                pc.binary_join_element_wise(prefixes, words.dictionary, "")
            )
            word_indices = words.indices.to_numpy()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": row_sums((token_counts > 0)[word_indices], offsets),
                    "n_tokens": row_sums(token_counts[word_indices], offsets),
                    "log_probability": np.negative(
                        row_sums(costs[word_indices], offsets)
                    )
                    / COST_SCALE,
                }
            )

    schema = "doc_id long, n_words long, n_tokens long, log_probability double"
    return replace_invalid_utf8(select_texts(documents)).mapInArrow(
        count_partition, schema
    )
