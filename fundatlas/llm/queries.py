"""Queries that run each corpus operator with its standard settings on a full table in a data directory.

``documents``      ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
``labels``         ``doc_id``, ``quality``
``embeddings``     ``vec_id``, ``embedding``
``pages``          ``page_id``, ``url``, ``html``
``conversations``  ``conv_id``, ``turn``, ``role``, ``text``
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, length, size

from fundatlas.llm.chat import format_conversations
from fundatlas.llm.jaccard_join import find_jaccard_clusters
from fundatlas.llm.language_id import identify_languages, train_language_model
from fundatlas.llm.line_dedup import remove_duplicate_blocks
from fundatlas.llm.mixing import mix_sources, compute_sampling_rates
from fundatlas.llm.packing import tokenize_and_chunk, pack_chunks
from fundatlas.llm.quality_classifier import score_quality, train_quality_model
from fundatlas.llm.quality_rules import apply_quality_rules
from fundatlas.llm.revisits import (
    deduplicate_captures,
    pages_to_captures,
    resolve_revisits,
)
from fundatlas.llm.search import build_block_index, quantize, top_k
from fundatlas.llm.warc import read_archives, write_archives
from fundatlas.sources.tables import read_table
from fundatlas.workspace import new_scratch_path

QUERY_SAMPLE_INTERVAL = 50
N_NEIGHBOURS = 5
MIN_QUALITY_SCORE = 0.3


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether a document is in ``fold`` of a split reproducible in any engine. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the fixed rules and per-group outlier check."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth vector by inner product after quantization."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_k(
        build_block_index(vectors),
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        N_NEIGHBOURS,
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the 1,024-token sequences, with a checksum of its token ids."""
    chunks = tokenize_and_chunk(read_table(spark, data_dir, "documents"))
    checksum = crc32("token_ids").alias("ids_crc32")
    return pack_chunks(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def texts_without_copied_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document, and return each text with its removal counts."""
    deduplicated = remove_duplicate_blocks(read_table(spark, data_dir, "documents"))
    n_blocks = size("removed_blocks").cast("long").alias("n_aligned_blocks")
    return deduplicated.select("doc_id", "text", "n_removed_lines", n_blocks)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents to measure accuracy."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def predicted_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out the labels of a fifth of the documents to measure accuracy.

    Text length is the only metadata feature, so that language and source names cannot bias the score.
    """
    docs = read_table(spark, data_dir, "documents").withColumn(
        "n_chars", length("text")
    )
    held_out = _in_fold(0, 5)
    model = train_quality_model(
        docs,
        read_table(spark, data_dir, "labels").filter(~held_out),
        metadata=["n_chars"],
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as deduplicated WARC archives, read them back, and return each page's record metadata."""
    archive_dir = output_dir or new_scratch_path(spark, "archives")
    write_archives(
        deduplicate_captures(pages_to_captures(read_table(spark, data_dir, "pages"))),
        archive_dir,
    )
    records = resolve_revisits(read_archives(spark, archive_dir, payloads=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and degree, at Jaccard similarity 0.8 on five-word shingles."""
    return find_jaccard_clusters(read_table(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch in which each source's share is proportional to the square root of its size."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, compute_sampling_rates(docs))


def maximal_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations that are not a prefix of another as ChatML, and count the characters used in the loss."""
    rendered = format_conversations(read_table(spark, data_dir, "conversations"))
    trained_chars = expr(
        "aggregate(trained_spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return rendered.withColumn("trained_chars", trained_chars).drop("trained_spans")
