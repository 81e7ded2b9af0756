"""Small synthetic corpora and helpers for loading them into Spark."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block bucket carried class_id count digest first length n_words number numbers offset place "
    "position range rank row score shard size slot term turn version weight word words"
).split()

SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
}


def make_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table, padding short rows with nulls and appending `CONFLICTING_COLUMNS`."""
    schema = SCHEMAS[table_name]
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for column in CONFLICTING_COLUMNS:
        table = table.append_column(column, pa.repeat("extra", len(rows)))
    return table


def make_dataframe(
    spark: SparkSession, rows: list[tuple], table_name: str = "documents"
) -> DataFrame:
    """Build a multi-partition DataFrame from `rows` using `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(table_name, rows)).repartition(3)


def write_corpus(data_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write all corpus tables to `data_dir` as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def random_text(rng: random.Random, n_words: int, alphabet: str = "abcdefghé") -> str:
    """Generate `n_words` random words, each 1 to 20 characters long."""
    word_lengths = rng.choices([1, 3, 4, 5, 7, 8, 9, 16, 17, 20], k=n_words)
    return " ".join("".join(rng.choices(alphabet, k=length)) for length in word_lengths)


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced."""
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def make_documents_with_duplicates(seed: int) -> list[tuple]:
    """Generate documents with duplicates, shared passages of varying length and edge-case texts."""
    rng = random.Random(seed)
    passages = [random_text(rng, n_words) for n_words in (5, 7, 19, 20, 21, 33, 80)]
    texts = [
        None,
        "",
        " \t\r\n",
        "one",
        "x" * 30_000,
        "x" * 49,
        "x" * 50,
        "ab " * 500,
        "\0" * 70,
    ]
    texts += [
        "日本語 🙂 " * 30,
        "語 🙂 日本" * 30,
        passages[3],
        passages[3],
        random_text(rng, 20_000),
    ]
    for _ in range(120):
        parts = [
            rng.choice([*passages, random_text(rng, rng.randrange(40))])
            for _ in range(4)
        ]
        texts.append(rng.choice([" ", "\n", " \t ", "\x0b", " "]).join(parts))
    texts += (
        [replace_random_words(rng, text, 2) for text in texts[-10:]]
        + texts[10:20]
        + [None, ""]
    )
    ids = rng.sample([*range(-20, 300), 2**63 - 1, -(2**63)], len(texts))
    return list(zip(ids, texts))
