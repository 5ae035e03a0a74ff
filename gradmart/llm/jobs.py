"""Jobs that run the corpus operators with production settings. Each job is a function of (spark, source).

`source` is a directory containing `documents.parquet` and, depending on the job, `labels.parquet` (`doc_id`, `quality`,
`toxic`), `benchmark.parquet` (`item_id`, `text`), `embeddings.parquet` (`vec_id`, `embedding`) and
`conversations.parquet` (`conv_id`, `turn`, `role`, `text`). Texts and token ids are returned as digests so that two
runs can be compared cheaply; call the operators directly to get the full data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.llm.collocations import mine_collocations
from gradmart.llm.conversations import audit_conversations
from gradmart.llm.decontamination import flag_contaminated
from gradmart.llm.documents import clean_labels
from gradmart.llm.jaccard import find_near_duplicate_groups
from gradmart.llm.neighbours import build_index, search_index
from gradmart.llm.packing import assemble_sequences, tokenize_into_chunks, pack_chunks
from gradmart.llm.quality import score_quality
from gradmart.llm.quality_rules import apply_quality_rules, select_trusted_documents
from gradmart.llm.sharding import write_shards
from gradmart.llm.substrings import remove_repeated_passages
from gradmart.llm.token_counts import count_tokens
from gradmart.llm.token_files import read_token_files, write_token_files
from gradmart.llm.tokenizing import ID_TYPE, resolve_tokenizer_path
from gradmart.llm.toxicity import score_toxicity
from gradmart.llm.unigram import read_pieces
from gradmart.sources.scratch import scratch_folder

TOKENIZER_FILENAME = "word_bpe_49k.json"
SENTENCEPIECE_FILENAME = "piece_bpe_32k.model"
FILE_END_ID = 2
SEQUENCE_END_ID = 1
SEQUENCE_TOKENS = 4_096

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7

NUM_SHARDS = 40
# Storage overhead per document, excluding its text.
RECORD_OVERHEAD_BYTES = 16

NUM_NEIGHBOURS = 5
QUERY_ID_MODULUS = 50


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(source).rstrip('/')}/{name}.parquet")


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate documents, matching on a Jaccard similarity of at least 0.8 over five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, source, "documents"))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity with positive-unlabelled learning, holding out a third of the labels.

    Non-toxic labels are used only to estimate the class prior.
    """
    is_held_out = _fold_id(3) == 1
    labels = clean_labels(read_table(spark, source, "labels"), "toxic").where(
        ~is_held_out
    )
    (prior,) = labels.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()
    scores, _ = score_toxicity(
        read_table(spark, source, "documents"), labels.where("label = 1"), prior
    )
    return _select_predictions(scores, is_held_out, TOXICITY_THRESHOLD)


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or lightly edited."""
    return flag_contaminated(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )


def unigram_token_counts(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Count each document's words and tokens, using the most likely segmentation under a 32,000-piece vocabulary."""
    return count_tokens(
        read_table(spark, source, "documents"),
        read_pieces(resolve_tokenizer_path(SENTENCEPIECE_FILENAME, tokenizers)),
    )


def stored_token_ids(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all token ids to binary files in `target`, then read back each document's offset and checksum."""
    target = target or scratch_folder(spark, "token-ids")
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizers)
    write_token_files(
        read_table(spark, source, "documents"), target, tokenizer_path, FILE_END_ID
    )
    n_tokens = F.expr(f"length(ids) div {ID_TYPE.itemsize}").alias("n_tokens")
    return read_token_files(spark, target).select(
        "doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove 13-word spans seen in an earlier document, and return word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, source, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s\s+|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def shuffled_shards(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the documents in random order to 40 shards of equal row count, and return each document's location."""
    sharded = write_shards(
        read_table(spark, source, "documents"),
        target or scratch_folder(spark, "shards"),
        NUM_SHARDS,
    )
    text = F.coalesce("text", F.lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (F.length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out a fifth of the labels from training."""
    return predict_quality(
        read_table(spark, source, "documents"), read_table(spark, source, "labels")
    )


def packed_sequences(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Return the position of each document, or chunk of a long one, in training sequences of at most 4,096 tokens."""
    chunks = _chunk_documents(read_table(spark, source, "documents"), tokenizers)
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Find the five nearest cosine neighbours of each vector whose id is divisible by 50, excluding self-matches."""
    embeddings = read_table(spark, source, "embeddings")
    return search_index(
        build_index(embeddings),
        embeddings.where(F.col("vec_id") % QUERY_ID_MODULUS == 0),
        NUM_NEIGHBOURS,
    )


def conversation_audits(spark: SparkSession, source: str) -> DataFrame:
    """Report each conversation's violations and the minimum-cost edits that make user and assistant turns alternate."""
    return audit_conversations(read_table(spark, source, "conversations"))


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Check each document's length, lexical diversity and similarity to documents labelled as high quality."""
    documents = read_table(spark, source, "documents")
    labels = read_table(spark, source, "labels")
    positive_labels = clean_labels(labels, "quality").where("label = 1")
    return apply_quality_rules(
        documents, select_trusted_documents(documents, positive_labels)
    )


def strongest_collocations(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 2,000 collocations per language, among phrases of two to five words with 100+ occurrences."""
    return mine_collocations(read_table(spark, source, "documents"))


def predict_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute `quality_scores` for the given documents and labels."""
    is_held_out = _fold_id(5) == 0
    return _select_predictions(
        score_quality(documents, labels.where(~is_held_out)),
        is_held_out,
        QUALITY_THRESHOLD,
    )


def build_training_sequences(
    documents: DataFrame, tokenizers: str | None = None
) -> DataFrame:
    """Build training sequences with token ids for the given documents, packed as in `packed_sequences`."""
    packed = pack_chunks(
        _chunk_documents(documents, tokenizers), SEQUENCE_TOKENS, group_as="group"
    )
    return assemble_sequences(packed, within=["group"])


def _chunk_documents(documents: DataFrame, tokenizers: str | None) -> DataFrame:
    return tokenize_into_chunks(
        documents,
        resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizers),
        SEQUENCE_END_ID,
        SEQUENCE_TOKENS,
    )


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _select_predictions(
    scores: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", predicted)
