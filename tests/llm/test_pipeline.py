"""Test that each pipeline stage removes exactly the records it targets."""

import random

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, drop_contaminated
from reachtally.llm.queries import read_table
from reachtally.sources import workspace
from reachtally.sources.workspace import materialise
from tests.llm.corpus import (
    replace_random_words,
    make_dataframe,
    random_text,
    write_corpus,
)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [random_text(rng, 150) for _ in range(30)]
    benchmark_text = random_text(rng, 30)
    unique_text = random_text(rng, 100)
    texts = dict(enumerate(clean_texts)) | {
        100: None,
        101: "12 34 !!",
        102: "這是一段沒有學過的文字 " * 20,
        200: clean_texts[0],
        201: replace_random_words(rng, clean_texts[1], 1),
        300: f"{' '.join(clean_texts[2].split()[:60])}\n{unique_text}",
        301: " ".join(clean_texts[3].split()[:40]),
        400: f"{random_text(rng, 80)} {' '.join(benchmark_text.split()[5:15])}",
    }
    rows = [
        (doc_id, text, None if doc_id in (5, 102) else "aa")
        for doc_id, text in texts.items()
    ]
    rows += [rows[6], (None, random_text(rng, 50), "aa")]
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=[(1, benchmark_text)])
    docs_df = read_table(spark, data_dir, "documents")
    docs_df = docs_df.withColumn("n_chars", F.length("text").cast("long"))
    expected_dtypes = docs_df.dtypes
    remaining_ids = set(texts)
    dropped_by_stage = {}

    *filters, (_, pack) = STAGES
    for name, stage in filters:
        docs_df = materialise(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == expected_dtypes
        rows_by_id = {row.doc_id: row for row in docs_df.collect()}
        dropped_by_stage[name], remaining_ids = remaining_ids ^ set(rows_by_id), set(
            rows_by_id
        )

    assert dropped_by_stage == {
        "language_id": {100, 101, 102},
        "near_dedup": {200, 201},
        "substring_dedup": {301},
        "decontamination": {400},
    }
    assert {doc_id: row.text for doc_id, row in rows_by_id.items()} == dict(
        enumerate(clean_texts)
    ) | {300: unique_text}
    assert all(
        row.n_chars == len(row.text) and row.block == "extra"
        for row in rows_by_id.values()
    )
    assert sorted(
        piece.doc_id for piece in pack(spark, docs_df, data_dir).collect()
    ) == sorted(remaining_ids)


def test_each_stage_handles_nulls_and_blank_texts_in_isolation(spark, tmp_path):
    data_dir = write_corpus(tmp_path, benchmark=[(None, None), (1, "")])
    docs_df = make_dataframe(
        spark, [(1, None, "aa"), (2, "", None), (3, "some words", "aa"), (None,)]
    )
    ids_by_stage = {
        name: sorted(row.doc_id for row in stage(spark, docs_df, data_dir).collect())
        for name, stage in STAGES
    }
    assert ids_by_stage == dict.fromkeys(ids_by_stage, [1, 2, 3]) | {
        "language_id": [3],
        "near_dedup": [1, 3],
    }


def test_decontamination_deletes_temporary_index(spark, tmp_path, monkeypatch):
    shared_dir = tmp_path / "shared"
    monkeypatch.setattr(workspace, "shared_folder", lambda spark: str(shared_dir))
    data_dir = write_corpus(tmp_path, benchmark=[(1, "a question")])
    docs_df = make_dataframe(
        spark, [(1, "here is a question", "aa"), (2, "here is none", "aa")]
    )
    assert [
        row.doc_id for row in drop_contaminated(spark, docs_df, data_dir).collect()
    ] == [2]
    [stored_path] = shared_dir.glob("*/*")
    assert spark.read.parquet(str(stored_path)).columns == ["doc_id"]
