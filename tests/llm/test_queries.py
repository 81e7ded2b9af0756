"""Test whole-table jobs against their reference SQL, expected schemas and empty inputs."""

import random
from itertools import product

import duckdb
import pytest

import corpus_pipeline
from reachtally.jobs import get_reference_sql
from reachtally.llm import queries
from tests.llm.corpus import SCHEMAS, make_documents_with_duplicates, write_corpus
from tests.support import sort_rows, collect_sorted, prefetch_results

EXPECTED_SCHEMAS = {
    queries.packed_sequences: "doc_id:bigint piece:int start:bigint length:bigint "
    "ids_crc32:bigint sequence_id:bigint offset:bigint",
    queries.target_likeness: "doc_id:bigint in_target:boolean n_tokens:bigint "
    "target_loss:double background_loss:double score:double",
    queries.nearest_embeddings: "query_id:bigint rank:int vec_id:bigint score:bigint",
    queries.repeated_passages: "doc_id:bigint n_words:bigint n_removed:bigint kept_sha256:string",
    queries.near_duplicates: "doc_id:bigint class_id:bigint",
    queries.balanced_shards: "doc_id:bigint size:bigint text_crc32:bigint law:string shard:int "
    "slot:bigint grown_shard:int",
    queries.benchmark_contamination: "doc_id:bigint n_words:bigint n_hit:bigint n_items:bigint "
    "items_sha256:string contaminated:boolean",
    queries.repeated_bytes: "doc_id:bigint n_bytes:bigint n_removed:bigint n_spans:bigint "
    "kept_sha256:string",
    queries.archived_pages: "page_id:bigint payload_bytes:bigint payload_digest:string "
    "record_type:string refers_to:bigint",
    queries.document_languages: "doc_id:bigint held_out:boolean lang_pred:string score:double "
    "n_languages:int",
    corpus_pipeline.run: "doc_id:bigint piece:int start:bigint length:bigint ids_crc32:bigint "
    "sequence_id:bigint offset:bigint ids:binary",
}
EDGE_CASE_TEXTS = {
    "blank": [None, " "],
    "huge": ["xyz é " * 200_000 + "q" * 300_000] * 2,
}


def name_of(job) -> str:
    return job.__name__


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    rng = random.Random(1)
    docs = make_documents_with_duplicates(1)
    excerpts = [text.split()[3 : rng.randrange(4, 30)] for _, text in docs[20:60:3]]
    vectors = [
        [rng.choice([-0.5, 0.0, 0.0004, 0.7]) for _ in range(3)] for _ in range(300)
    ]
    vectors += [
        None,
        [1.0, None, 1.0],
        [float("nan")] * 3,
        [float("inf")] * 3,
        [],
        [0.3],
    ] * 40
    urls = [None, "http://a.example/"]
    htmls = [None, "", "x" * 999, "é" * 500, "y" * 4_000]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=docs,
        benchmark=list(
            enumerate([None, "", "?!", "AB", *(", ".join(words) for words in excerpts)])
        ),
        embeddings=list(zip(range(-1_000, 10**6, 20), vectors)),
        pages=[(page_id, rng.choice(urls), rng.choice(htmls)) for page_id in range(40)],
    )


@pytest.fixture(scope="module")
def compare(request, spark, sample_dir, odd_dir):
    def run(job, tables: str) -> None:
        data_dir = {"sample": sample_dir, "odd": odd_dir}[tables]
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
                )
            expected = sort_rows(connection.sql(get_reference_sql(job)).fetchall())
        assert expected and collect_sorted(job(spark, data_dir)) == expected

    yield from prefetch_results(request, test_a_job_equals_its_sql, run)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    data_dir = write_corpus(tmp_path_factory.mktemp("nothing"))

    def run(job) -> tuple[str, list]:
        result = job(spark, data_dir)
        return " ".join(map(":".join, result.dtypes)), result.collect()

    yield from prefetch_results(
        request, test_empty_tables_give_the_columns_and_no_rows, run
    )


@pytest.fixture(scope="module")
def ids_from_extremes(request, spark, tmp_path_factory):
    def run(job, texts: str) -> set[int]:
        rows = list(zip((0, 100), EDGE_CASE_TEXTS[texts]))
        data_dir = write_corpus(
            data_dirs[job, texts],
            documents=[(*row, "aa") for row in rows],
            benchmark=[(None, None), (1, "ab " * 12)],
            embeddings=[(row_id, []) for row_id, _ in rows],
            pages=[(row_id, None, text) for row_id, text in rows],
            labels=[(0, 1, 0), (100, None, None)],
        )
        result = job(spark, data_dir)
        return {row_id for (row_id,) in result.select(result[0]).distinct().collect()}

    data_dirs = {
        case: tmp_path_factory.mktemp("extreme")
        for case in product(EXPECTED_SCHEMAS, EDGE_CASE_TEXTS)
    }
    yield from prefetch_results(
        request, test_only_blank_or_only_huge_texts_lose_no_row, run
    )


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize(
    "job", [job for job in EXPECTED_SCHEMAS if get_reference_sql(job)], ids=name_of
)
def test_a_job_equals_its_sql(compare, job, tables):
    compare(job=job, tables=tables)


@pytest.mark.parametrize("job", EXPECTED_SCHEMAS, ids=name_of)
def test_empty_tables_give_the_columns_and_no_rows(on_empty_tables, job):
    assert on_empty_tables(job=job) == (EXPECTED_SCHEMAS[job], [])


@pytest.mark.parametrize("texts", EDGE_CASE_TEXTS)
@pytest.mark.parametrize("job", list(EXPECTED_SCHEMAS)[:-1], ids=name_of)
def test_only_blank_or_only_huge_texts_lose_no_row(ids_from_extremes, job, texts):
    assert ids_from_extremes(job=job, texts=texts) == {0, 100}
