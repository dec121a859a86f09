"""Test the substring deduplication queries against reference SQL that enumerates every window."""

import duckdb
import pytest

from tests.llm.corpora import generate_prose
from tests.support import assert_same_rows, write_table
from tillbook.llm import queries, statements

parametrize_queries = pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_bytes, statements.REPEATED_BYTES_SQL),
        (queries.repeated_passages, statements.REPEATED_PASSAGES_SQL),
    ],
    ids=["bytes", "passages"],
)


def assert_matches_duckdb(spark, query, sql, data_dir):
    result = query(spark, str(data_dir))
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        expected = conn.sql(sql)
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())


@parametrize_queries
def test_matches_duckdb_on_sample_data(spark, data_root, query, sql):
    assert_matches_duckdb(spark, query, sql, data_root / "sf0.01")


@parametrize_queries
def test_matches_duckdb_on_null_empty_periodic_and_duplicate_texts(
    spark, tmp_path, query, sql
):
    page = generate_prose(1, 90)
    texts = [
        None,
        "",
        " \n",
        "😀" * 70,
        "ha " * 90,
        page,
        page,
        f"{generate_prose(2, 9)}\t{page} end",
    ]
    write_table(
        tmp_path / "documents.parquet",
        "doc_id bigint, text string",
        [*enumerate(texts)],
    )
    assert_matches_duckdb(spark, query, sql, tmp_path)
