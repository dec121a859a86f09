"""Test that token counts match the tokenizer libraries and that the cache avoids recomputation."""

import hashlib
import os
from pathlib import Path

import pytest
from pyspark.sql.functions import regexp_replace
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import (
    create_documents_df,
    sort_records,
    edge_case_records,
    generate_prose,
)
from tests.support import rows, write_table
from tillbook.llm import queries
from tillbook.llm.token_counts import CACHE_SCHEMA, count_tokens
from tillbook.llm.tokenizer_files import TokenizerFile

PIECES = "piece_bpe_32k.model"
BYTES = "byte_bpe_50k.json"


def load_encoder(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name == PIECES:
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def reference_token_counts(records, name):
    encode = load_encoder(name)
    return sort_records(
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in records
    )


@pytest.mark.parametrize("name", [PIECES, BYTES])
def test_counts_match_tokenizer_library(spark, output, name, at_any_size):
    page = generate_prose(1, 80)
    records = [
        (1, page),
        (1, page),
        (None, page),
        (2, "<s> a </s><|endoftext|>"),
        *edge_case_records(),
    ]
    counts_df = count_tokens(
        create_documents_df(spark, records), TokenizerFile.read(name), output
    )
    assert rows(counts_df, "doc_id", "n_bytes", "n_tokens") == reference_token_counts(
        records, name
    )


def test_appends_only_distinct_cache_misses_per_tokenizer(spark, output):
    def run_and_count_cache_entries(texts, name):
        count_tokens(
            create_documents_df(spark, enumerate(texts)),
            TokenizerFile.read(name),
            output,
        )
        return spark.read.parquet(output).count()

    assert run_and_count_cache_entries(["a", "a", "b", None, ""], PIECES) == 3
    assert run_and_count_cache_entries(["a", "b"], PIECES) == 3
    assert run_and_count_cache_entries(["a", "c", "c"], PIECES) == 4
    assert run_and_count_cache_entries(["a"], BYTES) == 5


def test_uses_cached_count_despite_duplicate_entries(spark, output):
    tokenizer = TokenizerFile.read(PIECES)
    cache_entry = (hashlib.sha256(b"a").digest(), 999)
    part_file = Path(output, f"tokenizer_digest={tokenizer.digest}", "part.parquet")
    write_table(part_file, CACHE_SCHEMA, [cache_entry, cache_entry])
    counts_df = count_tokens(
        create_documents_df(spark, [(1, "a"), (2, "b")]), tokenizer, output
    )
    assert rows(counts_df, "doc_id", "n_tokens") == [(1, 999), (2, 1)]


def test_texts_equal_after_normalization_share_cache_entry(spark, output):
    docs_df = create_documents_df(spark, [(1, "a\r\nb"), (2, "a\nb")])
    counts_df = count_tokens(
        docs_df,
        TokenizerFile.read(PIECES),
        output,
        lambda text: regexp_replace(text, "\r\n", "\n"),
    )
    assert (
        counts_df.drop("doc_id").distinct().count()
        == spark.read.parquet(output).count()
        == 1
    )


def test_empty_input_returns_no_rows_and_unknown_file_type_raises(spark, output):
    assert (
        count_tokens(
            create_documents_df(spark, []), TokenizerFile.read(PIECES), output
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="kinds"):
        TokenizerFile.read("README.md")


def test_query_flags_documents_exceeding_context_length(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    records = rows(queries.read_table(spark, data_dir, "documents"), "doc_id", "text")
    expected = [
        (*row, row[2] > 4096) for row in reference_token_counts(records, PIECES)
    ]
    assert rows(queries.token_counts(spark, data_dir)) == expected
    assert any(row[3] for row in expected)
