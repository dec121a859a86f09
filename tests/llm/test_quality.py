"""Tests for the quality classifier, checked against the model equation and held-out labels."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.corpora import create_documents_df, edge_case_records, generate_prose
from tests.support import create_df, collect_as_dict, rows
from tillbook.llm import queries
from tillbook.llm.factorisation import (
    FactorisationMachine,
    TrainingConfig,
    fit_factorisation_machine,
)
from tillbook.llm.quality import fit_quality, filter_by_quality, score_quality


def create_labels_df(spark, records):
    return create_df(spark, "doc_id bigint, quality int", list(records))


def generate_sample_text(doc_id):
    """Generate clean prose for even IDs and deliberately corrupted prose for odd IDs."""
    text = generate_prose(doc_id, 30 + doc_id % 90)
    corrupted_texts = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        f"{text[:6]} " * 50,
    ]
    return corrupted_texts[doc_id % 3] if doc_id % 2 else text


def test_linear_time_margin_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(rng.normal(size=50), rng.normal(size=(50, 4)))
    features = rng.permutation(50)[:12]
    values = rng.normal(size=12)
    pairwise_sum = sum(
        model.factors[a] @ model.factors[b] * x * y
        for (a, x), (b, y) in combinations(zip(features, values), 2)
    )
    expected = model.weights[features] @ values + pairwise_sum
    assert model.margin(features, values) == pytest.approx(expected)


def test_factorisation_machine_learns_xor():
    examples = [(np.array([a, 2 + b]), np.ones(2)) for a in (0, 1) for b in (0, 1)]
    model = fit_factorisation_machine(
        examples, [0, 1, 1, 0], np.ones(4), TrainingConfig()
    )
    assert [round(model.probability(*example), 1) for example in examples] == [
        0,
        1,
        1,
        0,
    ]


def test_classifies_unseen_documents_and_scores_edge_cases(spark):
    records = [(n, generate_sample_text(n)) for n in range(200)]
    docs_df = create_documents_df(
        spark, [*records, records[0], (None, records[0][1]), *edge_case_records()]
    )
    labels = [(n, 1 - n % 2) for n in range(100)]
    labels += [(0, 1), (1, 1), (150, None), (None, 1), (999, 0)]
    model = fit_quality(docs_df, create_labels_df(spark, labels), max_rows=80)
    scored_df = score_quality(docs_df, model)
    scores = collect_as_dict(scored_df, "doc_id", "score")
    assert scored_df.columns == docs_df.columns and scored_df.count() == docs_df.count()
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == scores[0] and scores[9000] == scores[9001]
    filtered_df = filter_by_quality(docs_df.filter("doc_id BETWEEN 100 AND 199"), model)
    assert rows(filtered_df, "doc_id", "score") == [
        (n, "clash") for n in range(100, 200, 2)
    ]

    retrained_model = fit_quality(
        docs_df.repartition(7), create_labels_df(spark, labels[::-1]), max_rows=80
    )
    assert np.array_equal(retrained_model.machine.factors, model.machine.factors)


def test_learns_interactions_between_metadata_and_text(spark):
    docs_df = create_documents_df(
        spark, [(n, generate_sample_text(n)) for n in range(240)]
    )
    docs_df = docs_df.withColumn("kind", when(col("doc_id") % 4 < 2, "prose"))
    labels = [(n, int(n % 4 in (0, 3))) for n in range(240)]
    model = fit_quality(
        docs_df, create_labels_df(spark, labels[:200]), metadata=["kind"]
    )
    scores = collect_as_dict(score_quality(docs_df, model), "doc_id", "score")
    assert [(n, round(scores[n])) for n in range(200, 240)] == labels[200:]


def test_empty_labels_give_neutral_scores_and_empty_documents_give_no_rows(spark):
    docs_df = create_documents_df(spark, [(1, "a b"), (2, None)])
    model = fit_quality(docs_df, create_labels_df(spark, []))
    assert rows(score_quality(docs_df, model), "score") == [(0.5,), (0.5,)]
    empty_df = create_documents_df(spark, [])
    assert (
        score_quality(
            empty_df, fit_quality(empty_df, create_labels_df(spark, [(1, 1)]))
        ).count()
        == 0
    )


def test_query_is_accurate_on_held_out_set_without_label_leakage(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    docs_df, labels_df = (
        queries.read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    scored_df = queries.quality_scores(spark, sf_dir)
    held_out_rows = rows(
        scored_df.filter("held_out").join(labels_df, "doc_id"), "quality", "predicted"
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for actual, predicted in held_out_rows
                    if actual == label
                ]
            )
            >= 0.9
        )

    flipped_label = when(queries.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    masked_metadata_df = docs_df.withColumns(
        {"lang": lit("xx"), "source": lit("elsewhere")}
    )
    model = queries.train_quality_model(
        masked_metadata_df, labels_df.withColumn("quality", flipped_label)
    )
    rescored_df = score_quality(masked_metadata_df, model)
    assert rows(rescored_df, "doc_id", "score") == rows(scored_df, "doc_id", "score")
