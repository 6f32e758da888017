"""Tests that each pipeline stage removes the intended documents. The corpus is synthetic."""

from collections import Counter
from unittest.mock import patch

import duckdb
import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, table
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tillvoice.catalog import standalone_sql
from tillvoice.llm import decontamination, queries
from tillvoice.llm.__main__ import main
from tillvoice.llm.simhash import fingerprint
from tillvoice.sources.tables import Table

BENCHMARK_ITEM = generate_text("item", 40)
CLEAN_DOCS = [(n, generate_text(n, 100 + 40 * n)) for n in range(40)]
LOW_QUALITY_DOCS = [
    (n, generate_text(n, 80).upper().replace(" ", "!! ")) for n in range(40, 60)
]
EXACT_DUPLICATES = [
    (60, CLEAN_DOCS[0][1].replace(" ", "\n ")),
    (None, CLEAN_DOCS[1][1]),
    CLEAN_DOCS[2],
]
NEAR_DUPLICATES = [(61, CLEAN_DOCS[39][1] + " more")]
CONTAMINATED_DOCS = [
    (62, f"{generate_text(62, 90)} {BENCHMARK_ITEM}"),
    (3, f"{BENCHMARK_ITEM} {generate_text(63, 90)}"),
]
REMOVED_BY_STAGE = [
    LOW_QUALITY_DOCS,
    EXACT_DUPLICATES,
    NEAR_DUPLICATES,
    CONTAMINATED_DOCS,
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("corpus")
    labels = [(n, int(n < 40)) for n in range(4, 56)]
    tables = {
        "documents": documents(spark, sum(REMOVED_BY_STAGE, CLEAN_DOCS)),
        "labels": table(spark, labels, doc_id="int64", quality="int32"),
        "benchmark": table(
            spark, [(1, BENCHMARK_ITEM)], item_id="int64", text="string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{source_dir}/{name}.parquet")
    return str(source_dir)


def test_each_stage_removes_only_expected_documents(at_scale, corpus_dir, tmp_path):
    duplicate_hash, original_hash = (
        fingerprint(text.encode()) for _, text in (NEAR_DUPLICATES[0], CLEAN_DOCS[39])
    )
    assert (duplicate_hash ^ original_hash).bit_count() <= 2
    docs = input_docs = at_scale.read.parquet(f"{corpus_dir}/documents.parquet")
    for stage_number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1], start=1):
        stage(at_scale, docs, corpus_dir).write.parquet(str(tmp_path / name))
        docs = at_scale.read.parquet(str(tmp_path / name))
        assert docs.dtypes == input_docs.dtypes
        assert Counter(collect_sorted_rows(docs, "doc_id", "text")) == Counter(
            sum(REMOVED_BY_STAGE[stage_number:], CLEAN_DOCS)
        )


def test_decontamination_fits_latent_space_on_all_documents(spark, corpus_dir):
    clean_rows = [(n, generate_text(n, 12)) for n in range(100, 1300)]
    docs = documents(spark, clean_rows + CONTAMINATED_DOCS)
    with patch.object(
        decontamination, "fit_space", wraps=decontamination.fit_space
    ) as fit_spy:
        decontaminated_docs = corpus_pipeline.drop_benchmark_leaks(
            spark, docs, corpus_dir
        )
    expected_texts = sorted(
        [(BENCHMARK_ITEM,), *((text,) for _, text in clean_rows + CONTAMINATED_DOCS)]
    )
    assert collect_sorted_rows(fit_spy.call_args.args[0], "text") == expected_texts
    assert collect_sorted_rows(decontaminated_docs, "doc_id", "text") == clean_rows


def test_pipeline_packs_only_clean_documents(spark, corpus_dir):
    packed = corpus_pipeline.run(spark, corpus_dir)
    assert collect_sorted_rows(packed.where("piece = 0"), "doc_id") == [
        (n,) for n, _ in CLEAN_DOCS
    ]


@pytest.mark.parametrize(
    "stage, kept",
    [
        (corpus_pipeline.drop_copies, [None, -5, 900, 902, 903, 904, 905, 906, 906]),
        (corpus_pipeline.drop_near_copies, [None, -5, 900, 903, 904, 905, 906, 906]),
        (corpus_pipeline.drop_low_quality, [doc_id for doc_id, _ in EDGE_CASE_ROWS]),
        (
            corpus_pipeline.drop_benchmark_leaks,
            [doc_id for doc_id, _ in EDGE_CASE_ROWS],
        ),
    ],
)
def test_stage_handles_edge_case_rows(spark, corpus_dir, stage, kept):
    actual = stage(spark, documents(spark, EDGE_CASE_ROWS), corpus_dir)
    assert Counter(row.doc_id for row in actual.collect()) == Counter(kept)


def test_every_stage_handles_empty_input(spark, corpus_dir):
    docs = documents(spark, [])
    assert all(
        stage(spark, docs, corpus_dir).isEmpty() for _, stage in corpus_pipeline.STAGES
    )


def test_cli_saves_job_result(spark, corpus_dir, tmp_path):
    options = ["--index-dir", f"{tmp_path}/index", "--save", f"{tmp_path}/result"]
    main(["exact_dedup", "--source-dir", corpus_dir, *options])
    assert Table(spark, f"{tmp_path}/result").read().where("NOT kept").count() == len(
        EXACT_DUPLICATES
    )


@pytest.mark.parametrize("query", [queries.exact_dedup, queries.substring_dedup])
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(standalone_sql(query.__name__)).to_arrow_table()
    assert_same_rows(query(spark, sample_dir), expected)
