"""Detect and redact credentials.

A high-recall regex extracts candidates: private keys, values assigned to a name, and long tokens.
Most are false positives such as checksums, ids and placeholders, which a random forest trained on
labelled findings filters out. The scan, including model scoring, uses only built-in row-level Spark
expressions and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat,
    concat_ws,
    exists,
    expr,
    get,
    inline,
    left,
    lit,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from tillbook.llm.columns import bind_once, text_or_empty
from tillbook.llm.forest import RandomForest, fit_forest
from tillbook.llm.secret_features import (
    CANDIDATE_PATTERN,
    CONTEXT_CHARS,
    extract_candidate_features,
)

MASK = "[SECRET]"
_PREFIX_SUM_BLOCK_SIZE = 256


def list_candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Return one row per candidate: ``doc_id``, ``path``, ``before``, ``value`` and ``after``.

    Review the rows and add a boolean ``is_secret`` label to use them in :func:`fit_secret_forest`.
    """
    exploded_candidates = inline(_extract_candidates(path))
    return docs.select("doc_id", exploded_candidates).select(
        "doc_id", "path", "before", "value", "after"
    )


def fit_secret_forest(
    findings: DataFrame,
    trees: int = 20,
    depth: int = 10,
    max_rows: int = 100_000,
    seed: int = 0,
) -> RandomForest:
    """Train an ``is_secret`` classifier on up to ``max_rows`` findings, skipping unlabelled rows."""
    features = extract_candidate_features(
        *map(col, ("value", "before", "after", "path"))
    )
    training_df = findings.select(
        features.alias("features"), col("is_secret").alias("label")
    )
    return fit_forest(training_df, trees, depth, max_rows, seed)


def scan_secrets(
    docs: DataFrame,
    forest: RandomForest,
    path: str | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Scan for secrets and add or replace ``n_candidates``, ``findings`` and ``redacted``.

    ``path`` optionally names the column holding each text's source path. A finding is a candidate
    that scores at least ``min_score``. It reports ``start`` (0-based character offset), ``length``
    and ``score``, but never the value. A null text has no findings and stays null. Each row is
    scanned independently and in full, so ids and duplicate rows do not affect the result.

    An empty text has no findings. Other columns pass through, and empty input returns no rows.
    """

    def add_features(candidate: Column) -> Column:
        fields = (candidate[name] for name in ("value", "before", "after", "path"))
        return candidate.withField("features", extract_candidate_features(*fields))

    def is_secret(candidate: Column) -> Column:
        return candidate["score"] >= min_score

    def to_finding(candidate: Column) -> Column:
        start = candidate["start"].alias("start")
        length = F.length(candidate["value"]).alias("length")
        return struct(start, length, candidate["score"].alias("score"))

    def redact(candidate: Column) -> Column:
        replacement = when(is_secret(candidate), MASK).otherwise(candidate["value"])
        return concat(candidate["gap"], replacement, candidate["rest"])

    score_sql = forest.sql("c.features")
    scored_sql = f"transform(findings, c -> struct(c.gap, c.value, c.rest, c.start, {score_sql} AS score))"
    redacted_text = array_join(transform("findings", redact), "")
    return (
        docs.withColumn("findings", transform(_extract_candidates(path), add_features))
        .withColumn("findings", expr(scored_sql))
        .withColumns(
            {
                "n_candidates": size("findings"),
                "findings": transform(F.filter("findings", is_secret), to_finding),
                "redacted": when(
                    exists("findings", is_secret), redacted_text
                ).otherwise(col("text").cast("string")),
            }
        )
    )


def _extract_candidates(path: str | None) -> Column:
    """Extract candidates whose ``gap``, ``value`` and ``rest`` concatenate to the original text."""
    source_path = (col(path) if path else lit(None)).cast("string")

    def build_candidates(values: Column, gaps: Column) -> Column:
        def build_candidate(end: Column, index: Column) -> Column:
            gap = gaps[index]
            value = values[index]
            following = gaps[index + 1]
            # Include the previous match: a long name is itself a candidate, but must still appear
            # in the context of its value.
            preceding = concat_ws("", get(values, index - 1), gap)
            return struct(
                gap.alias("gap"),
                value.alias("value"),
                when(index + 1 == size(values), following).otherwise("").alias("rest"),
                (end - F.length(value)).alias("start"),
                right(preceding, lit(CONTEXT_CHARS)).alias("before"),
                left(following, lit(CONTEXT_CHARS)).alias("after"),
                source_path.alias("path"),
            )

        lengths = transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return transform(bind_once(lengths, _compute_prefix_sums), build_candidate)

    def split_on_matches(values: Column) -> Column:
        candidates = bind_once(
            split(text_or_empty(), CANDIDATE_PATTERN),
            lambda gaps: build_candidates(values, gaps),
        )
        return when(size(values) > 0, candidates).otherwise(array())

    return bind_once(
        regexp_extract_all(text_or_empty(), lit(CANDIDATE_PATTERN), 0), split_on_matches
    )


def _compute_prefix_sums(numbers: Column) -> Column:
    """Return inclusive prefix sums, using block sums to stay fast on very large key dumps."""

    def sum_slice(values: Column, offset: Column | int, count: Column | int) -> Column:
        return aggregate(
            F.slice(values, offset + 1, count), lit(0), lambda acc, x: acc + x
        )

    def prefix_sum_at(index: Column, block_sums: Column) -> Column:
        block_index = (index / _PREFIX_SUM_BLOCK_SIZE).cast("int")
        partial_sum = sum_slice(
            numbers,
            block_index * _PREFIX_SUM_BLOCK_SIZE,
            index % _PREFIX_SUM_BLOCK_SIZE + 1,
        )
        return sum_slice(block_sums, 0, block_index) + partial_sum

    block_offsets = sequence(lit(0), size(numbers), lit(_PREFIX_SUM_BLOCK_SIZE))
    return bind_once(
        transform(
            block_offsets,
            lambda offset: sum_slice(numbers, offset, _PREFIX_SUM_BLOCK_SIZE),
        ),
        lambda block_sums: transform(
            numbers, lambda _, index: prefix_sum_at(index, block_sums)
        ),
    )
