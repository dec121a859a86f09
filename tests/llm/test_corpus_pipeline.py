"""Integration tests for the corpus pipeline. The credential used here is fake."""

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from tests.llm.corpora import (
    replace_random_words,
    edge_case_records,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import create_df, collect_as_dict, rows, write_table
from tillbook.toolkit.scratch import materialize

DOCUMENTS_DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_ITEM = generate_prose("item", 30)
FAKE_TOKEN = "3fa9c1d07be54268a0c9e7d1b2f4a6c8e0d2b4f6"


def add_document_metadata(records):
    sources = ("a", "b", None)
    return [
        (doc_id, text, None, sources[(doc_id or 0) % 3], len(text or "") or None)
        for doc_id, text in records
    ]


@pytest.fixture
def folder(tmp_path):
    """Write the input tables. IDs 0-59 are clean, 60-99 low quality, and 100+ test later stages."""
    texts = [generate_prose(n, 150) for n in range(60)]
    texts += [
        generate_prose(n, 150).upper().replace(" ", "!! ") for n in range(60, 100)
    ]
    long_text = generate_prose("page", 4000)
    texts += [
        long_text,
        replace_random_words(long_text, 1),
        texts[0],
        f"{generate_prose(103, 90)} {BENCHMARK_ITEM}",
    ]
    texts += [f'{generate_prose(104, 200)} token = "{FAKE_TOKEN}"']
    write_table(
        tmp_path / "documents.parquet",
        DOCUMENTS_DDL,
        add_document_metadata(enumerate(texts)),
    )
    labels = [(n, int(not 60 <= n < 100)) for n in range(0, 102, 2)]
    write_table(tmp_path / "labels.parquet", "doc_id bigint, quality int", labels)
    write_table(
        tmp_path / "benchmark.parquet",
        "item_id bigint, text string",
        [(1, BENCHMARK_ITEM)],
    )
    return str(tmp_path)


def test_each_stage_affects_only_expected_documents(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    outputs, affected_ids = [docs_df], {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        outputs.append(materialize(stage(spark, outputs[-1], folder)))
        assert outputs[-1].dtypes == docs_df.dtypes
        affected_ids[name] = [
            doc_id for (doc_id,) in rows(outputs[-2].subtract(outputs[-1]), "doc_id")
        ]
    assert affected_ids == {
        "quality": list(range(60, 100)),
        "near_duplicates": [101, 102],
        "decontamination": [103],
        "secrets": [104],
    }
    text, n_chars = collect_as_dict(outputs[-1], "doc_id", "text", "n_chars")[104]
    assert text.endswith('token = "[SECRET]"') and n_chars == len(text)

    mixed_df = corpus_pipeline.run(spark, folder)
    assert rows(mixed_df) == rows(
        corpus_pipeline.mix_sources(spark, outputs[-1], folder)
    )
    assert mixed_df.drop("copy").subtract(outputs[-1]).isEmpty()
    assert rows(mixed_df.select("copy").distinct()) == [(1,), (2,)]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_extra_columns_and_empty_input(
    spark, folder, name, stage
):
    records = add_document_metadata(
        [
            *edge_case_records(),
            (2, generate_prose(2, 150)),
            (2, generate_prose(2, 150)),
            (None, "no id"),
        ]
    )
    docs_df = with_conflicting_columns(create_df(spark, DOCUMENTS_DDL, records))
    result_df = materialize(stage(spark, docs_df, folder))
    assert result_df.columns == docs_df.columns
    assert result_df.drop("copy").subtract(docs_df.drop("copy")).isEmpty()
    expected_count = {"near_duplicates": 1, "mixing": 4}.get(name, 2)
    assert result_df.filter(col("doc_id") == 2).count() == expected_count
    assert stage(spark, docs_df.limit(0), folder).count() == 0
