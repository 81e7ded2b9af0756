"""Queries that run each operator on a full table in `data_dir`, with training corpus settings.

Results contain counts and digests instead of texts, so two runs can be compared cheaply.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachtally.llm.capture_index import capture_key
from reachtally.llm.cross_entropy import cross_entropy_difference
from reachtally.llm.decontamination import benchmark_overlap
from reachtally.llm.ids import filter_valid_ids
from reachtally.llm.language_id import detect_language, train_language_profiles
from reachtally.llm.near_dedup import cluster_near_duplicates
from reachtally.llm.packing import pack_pieces
from reachtally.llm.positional_index import PositionalIndex
from reachtally.llm.sharding import assign_shards
from reachtally.llm.substring_dedup import remove_repeated_passages
from reachtally.llm.suffix_dedup import remove_repeated_bytes
from reachtally.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from reachtally.llm.vector_search import top_k_inner_products
from reachtally.llm.web_archive import WebArchive
from reachtally.sources.workspace import resolve_output_dir

SEQUENCE_TOKENS = 4096
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SHARDS = 16
# Pages have no capture timestamp, but every WARC record requires one.
UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir`, stored as a single Parquet file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces that fit a training sequence, with a CRC-32 of their ids."""
    tokenizer_path = resolve_tokenizer_path(TOKENIZER, tokenizer_dir)
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT, by_word=True
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all document pieces into 4096-token sequences and return their placements."""
    pieces = training_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference, targeting high-quality, non-toxic ones."""
    labels = read_table(spark, data_dir, "labels")
    target = labels.filter((F.col("quality") == 1) & (F.col("toxic") == 0))
    return cross_entropy_difference(read_table(spark, data_dir, "documents"), target)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every 100th embedding, excluding itself.

    Components are scaled by 1024 and floored, so scores are integers and ties are exact.
    """
    quantized = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    embeddings = read_table(spark, data_dir, "embeddings").filter(is_finite)
    vectors = embeddings.select("vec_id", quantized.alias("vector"))
    queries = vectors.filter(F.col("vec_id") % 100 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return top_k_inner_products(vectors, queries, k=10, skip_own_id=True)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word spans and return counts and a digest per document."""
    # The pattern skips single spaces, which avoids rewriting nearly every word separator.
    normalized = F.trim(F.regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=20
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.coalesce(normalized, F.lit("")), 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and a 0.8 similarity threshold."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of similar byte size, keeping identical texts adjacent."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    assignments = assign_shards(
        read_table(spark, data_dir, "documents"),
        SHARDS,
        key=F.xxhash64(content),
        size=F.length(content) + 1,
        text_crc32=F.crc32(content),
        law=F.lit("bytes"),
    )
    # Adding a shard shifts every size-based boundary, so `grown_shard` cannot be predicted.
    return assignments.withColumn("grown_shard", F.lit(None).cast("int"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    index = PositionalIndex.build(read_table(spark, data_dir, "documents"))
    items_csv = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return benchmark_overlap(
        index, read_table(spark, data_dir, "benchmark"), window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(items_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte spans seen in earlier documents and return counts and a digest for each."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_length=50
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    captured_at: datetime = UNKNOWN_CAPTURE_TIME,
) -> DataFrame:
    """Archive all pages, then fetch each through the index and return its record metadata."""
    pages = filter_valid_ids(read_table(spark, data_dir, "pages"), "page_id")
    archive = WebArchive(spark, resolve_output_dir(spark, output_dir))
    archive.write(pages, captured_at, min_revisit_bytes=1000)
    return archive.fetch(pages.select(capture_key("url", F.col("page_id")))).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 80% and flagging the rest as `held_out`."""
    docs = filter_valid_ids(read_table(spark, data_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    prediction = detect_language(
        spark, "text", train_language_profiles(docs.filter(~held_out))
    )
    scored_docs = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("verdict")
    )
    return scored_docs.select(
        "doc_id",
        "held_out",
        "verdict.lang_pred",
        "verdict.score",
        F.size("verdict.mixture").alias("n_languages"),
    )
