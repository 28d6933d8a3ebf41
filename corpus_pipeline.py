"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. All stages except the last
preserve the input schema. Each result is written to Parquet before the next stage reads it, so losing an
executor only recomputes the current stage. The stage's intermediate tables are then deleted.

Every stage processes texts without truncation and returns an empty table for empty input. All stages except
the last pass extra columns through unchanged, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from fundatlas.functions.names import column
from fundatlas.llm.jaccard_join import drop_near_duplicates
from fundatlas.llm.language_id import filter_by_language, train_language_model
from fundatlas.llm.line_dedup import remove_duplicate_blocks
from fundatlas.llm.mixing import mix_sources, compute_sampling_rates
from fundatlas.llm.packing import tokenize_and_chunk, pack_chunks
from fundatlas.sources.sinks import write_table
from fundatlas.sources.tables import read_table
from fundatlas.workspace import new_scratch_path, scratch_space

# Prevents name collisions between operator-added columns and input columns.
_STAGE_PREFIX = "_stage_"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that cannot be confidently classified as one of the corpus's labelled languages.

    Null and empty texts, texts without letters, and ties between two languages are dropped. Rows with a null
    ``lang`` are excluded from training but still classified. Duplicate rows get the same prediction.
    """
    return filter_by_language(docs, train_language_model(docs))


def remove_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document, and drop documents left blank as a result.

    ``n_chars`` is recomputed for modified texts. Null and empty texts and rows with a null id are unchanged.
    Rows that share an id, such as duplicate rows, are not deduplicated against each other.
    """
    is_edited = col(f"{_STAGE_PREFIX}n_removed_lines") > 0
    return (
        remove_duplicate_blocks(docs, prefix=_STAGE_PREFIX)
        .filter(~is_edited | col("text").rlike(r"\S"))
        .withColumn(
            "n_chars", when(is_edited, length("text")).otherwise(col("n_chars"))
        )
        .select(*map(column, docs.columns))
    )


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates.

    Duplicate rows collapse to one. Ties on id are broken by the text digest, and null ids sort last.
    Null and empty texts are never treated as duplicates and are all kept.
    """
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample and shuffle so that each source's share is proportional to the square root of its size.

    Upsampled copies keep the original id. A null source is treated as a separate source, null and empty texts
    are sampled like any other, and duplicate rows get the same number of copies.
    """
    return mix_sources(docs, compute_sampling_rates(docs), prefix=_STAGE_PREFIX).select(
        *map(column, docs.columns)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk, returning each chunk's token ids, checksum and position in a 1,024-token sequence.

    Every row counts as a document, including duplicates and rows with a null id. A null or empty text yields
    only the end token. Chunks of equal length are placed in hash order.
    """
    return pack_chunks(
        tokenize_and_chunk(docs).withColumn("ids_crc32", crc32("token_ids"))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_copied_lines),
    ("jaccard_join", keep_one_near_copy),
    ("mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, last_stage) = STAGES
    for name, stage in preprocessing_stages:
        with scratch_space(spark):
            docs = write_table(
                stage(spark, docs, sf_dir), new_scratch_path(spark, name)
            )
    return last_stage(spark, docs, sf_dir)
