"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the source table directory, and
processes the full output of the previous stage. All but the last preserve their input columns,
whatever their names. Rows with a null `doc_id` are dropped, duplicate ids are handled as each
operator documents, and empty input gives empty output. Signatures and the index are deleted as
soon as the ids to drop are known, which frees storage for the later stages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachtally.llm.decontamination import benchmark_overlap
from reachtally.llm.ids import filter_valid_ids, exclude_ids
from reachtally.llm.language_id import detect_language, train_language_profiles
from reachtally.llm.near_dedup import cluster_near_duplicates
from reachtally.llm.packing import pack_pieces
from reachtally.llm.positional_index import PositionalIndex
from reachtally.llm.queries import SEQUENCE_TOKENS, read_table, training_pieces
from reachtally.llm.substring_dedup import remove_repeated_passages
from reachtally.sources.workspace import materialise_with_cleanup, materialise


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or are mostly in languages not found in `lang`.

    Language profiles are trained on the input, so every document is dropped if none has a `lang`.
    Mixed-language documents and those with a null `lang` are classified by text like any other.
    """
    docs = filter_valid_ids(docs)
    return docs.filter(
        detect_language(spark, "text", train_language_profiles(docs))["accepted"]
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the document with the smallest id in each near-duplicate cluster."""

    def find_duplicate_ids() -> DataFrame:
        clusters = cluster_near_duplicates(docs)
        return clusters.filter(F.col("doc_id") != F.col("class_id")).select("doc_id")

    return exclude_ids(docs, materialise_with_cleanup(spark, find_duplicate_ids))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier 20-word spans, and drop documents that lose all their words.

    `n_chars` is recomputed for modified texts. Null and blank texts pass through unchanged.
    """
    extra_columns = [name for name in docs.columns if name not in ("doc_id", "text")]
    is_modified = F.col("n_removed") > 0
    columns = {
        name: F.col("carried")[name] if name in extra_columns else F.col(name)
        for name in docs.columns
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(is_modified, F.length("text")).otherwise(
            columns["n_chars"]
        )
    return (
        remove_repeated_passages(docs, window=20, carry=extra_columns)
        .filter(~is_modified | (F.col("n_removed") < F.col("n_words")))
        .select(*(column.alias(name) for name, column in columns.items()))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a 10-word span of a benchmark item, or a shorter item in full."""
    benchmark = read_table(spark, sf_dir, "benchmark")

    def find_contaminated_ids() -> DataFrame:
        overlap = benchmark_overlap(PositionalIndex.build(docs), benchmark, window=10)
        return overlap.filter(F.col("n_hit") > 0).select("doc_id")

    return exclude_ids(docs, materialise_with_cleanup(spark, find_contaminated_ids))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token `ids` and its position in a 4096-token sequence."""
    packed = pack_pieces(training_pieces(docs), SEQUENCE_TOKENS)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the `documents` in `sf_dir`, storing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
