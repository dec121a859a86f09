"""Licence detection by the Dice coefficient of word bigrams, using built-in Spark expressions.

Texts are normalised to lower-case alphanumeric tokens, so comment markers, line wrapping and
punctuation are ignored. A licence is rarely the whole document, so each line, sentence, paragraph
and run of licence-like lines or sentences is compared as well as the full text. Two filters prune
most comparisons without false negatives. For a threshold ``t`` and ``r = t / (2 - t)``:

* Length filter: a passage with ``n`` bigrams can only match templates with ``n * r`` to ``n / r``
  bigrams.
* Prefix filter: a matching passage contains at least a fraction ``r`` of the template's bigrams, so
  it overlaps any subset larger than a fraction ``1 - r``. The longest bigrams form that subset, the
  template's signature.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_position,
    col,
    concat,
    concat_ws,
    element_at,
    exists,
    from_json,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillbook.llm.columns import bind_once, text_or_empty
from tillbook.llm.licence_templates import standard_templates

# Templates are embedded in the query plan sent to the executors, so their total size is capped.
MAX_TEMPLATE_CHARACTERS = 4 * 1024**2
_TEMPLATES_TYPE = "array<struct<licence string, bigrams array<string>>>"
_LINE_END = r"\R"
_SENTENCE_END = r"\R|(?<=[.!?])\s"
_PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*+\n"
_BREAK_MARKER = "\x00"
# Number of leading bigrams compared to detect that a sentence starts a template.
_OPENING_WORDS = 4
_EPSILON = 1e-9


def word_bigrams(text: Column) -> Column:
    """Normalise the text and return its word bigrams, including duplicates."""
    normalised = replace(lower(text), lit("licence"), lit("license"))

    def to_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return transform(next_words, lambda word, i: concat_ws(" ", words[i], word))

    return bind_once(
        regexp_extract_all(normalised, lit(r"[\p{L}\p{N}]+"), 0), to_bigrams
    )


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_dice: float = 0.8,
) -> DataFrame:
    """Add or replace ``licences``: each detected ``licence`` with its top ``dice``, highest first.

    ``templates`` are (licence, text) pairs and default to the built-in set. Each passage matches
    only its most similar template, provided the score reaches ``min_dice``. Ties are broken by
    licence name. Null texts, and passages or templates of fewer than two words, never match. Each
    row is scanned in full and independently, so ids and duplicates have no effect and no shuffle is
    needed.

    Other columns pass through, and empty input returns no rows.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    templates = standard_templates() if templates is None else templates
    template_bigrams = _compute_template_bigrams(docs.sparkSession, templates)
    ratio = min_dice / (2 - min_dice) - _EPSILON
    signatures = {
        bigram
        for template in template_bigrams
        for bigram in _signature(template["bigrams"], ratio)
    }
    templates_col = from_json(lit(json.dumps(template_bigrams)), _TEMPLATES_TYPE)

    def may_match(text: Column) -> Column:
        return exists(
            word_bigrams(text), lambda bigram: bigram.isin(sorted(signatures))
        )

    def match_passage(passage: Column) -> Column:
        bigrams = array_distinct(word_bigrams(passage))
        return bind_once(
            bigrams,
            lambda bound_bigrams: _best_template(bound_bigrams, templates_col, ratio),
        )

    passages = F.filter(
        _candidate_passages(text_or_empty(), template_bigrams), may_match
    )
    hits = F.filter(
        transform(passages, match_passage), lambda hit: -hit["rank"] >= min_dice
    )
    licences = bind_once(sort_array(array_distinct(hits)), _best_match_per_licence)
    return docs.withColumn(
        "licences", when(may_match(text_or_empty()), licences).otherwise(array())
    )


def _compute_template_bigrams(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[dict]:
    """Compute each template's distinct bigrams with the same expression used for documents."""
    if sum(len(text or "") for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"templates may have {MAX_TEMPLATE_CHARACTERS} characters in all"
        )
    columns = [
        pa.array([template[i] for template in templates], pa.string()) for i in (0, 1)
    ]
    templates_df = spark.createDataFrame(
        pa.table(columns, ["licence", "text"])
    ).dropna()
    bigrams = array_distinct(word_bigrams(col("text"))).alias("bigrams")
    return [
        row.asDict()
        for row in templates_df.select("licence", bigrams).collect()
        if row.bigrams
    ]


def _signature(bigrams: list[str], ratio: float) -> list[str]:
    max_missing = len(bigrams) - math.ceil(len(bigrams) * ratio)
    return sorted(bigrams, key=len, reverse=True)[: max_missing + 1]


def _candidate_passages(text: Column, templates: list[dict]) -> Column:
    """Return the distinct passages of a text that could each be a single licence.

    Runs of sentences detect licences whose line breaks were lost. A new run also starts at the
    opening words of any template, which separates two back-to-back licences.
    """
    vocabulary = sorted(
        {bigram for template in templates for bigram in template["bigrams"]}
    )
    prefixes = sorted(
        {" ".join(template["bigrams"][:_OPENING_WORDS]) for template in templates}
    )

    def is_licence_like(bigrams: Column) -> Column:
        in_vocabulary = F.filter(bigrams, lambda bigram: bigram.isin(vocabulary))
        return 2 * F.size(in_vocabulary) >= F.size(bigrams)

    def mark_line(line: Column) -> Column:
        return when(bind_once(word_bigrams(line), is_licence_like), line).otherwise(
            _BREAK_MARKER
        )

    def mark_sentence(sentence: Column) -> Column:
        def apply_marker(bigrams: Column) -> Column:
            starts_template = array_join(F.slice(bigrams, 1, _OPENING_WORDS), " ").isin(
                prefixes
            )
            new_run = when(starts_template, concat(lit(_BREAK_MARKER), sentence))
            return new_run.when(is_licence_like(bigrams), sentence).otherwise(
                _BREAK_MARKER
            )

        return bind_once(array_distinct(word_bigrams(sentence)), apply_marker)

    def merge_runs(segments: Column) -> Column:
        return split(array_join(segments, "\n"), _BREAK_MARKER)

    delimiters = _LINE_END, _SENTENCE_END, _PARAGRAPH_END
    lines, sentences, paragraphs = (split(text, delimiter) for delimiter in delimiters)
    marked_segments = transform(lines, mark_line), transform(sentences, mark_sentence)
    passages = (
        array(text),
        lines,
        sentences,
        paragraphs,
        *map(merge_runs, marked_segments),
    )
    return array_distinct(concat(*passages))


def _best_template(bigrams: Column, templates: Column, ratio: float) -> Column:
    """Return ``rank`` (negated Dice) and ``licence`` of the best template of compatible length."""
    size = F.size(bigrams)

    def passes_length_filter(template: Column) -> Column:
        return F.size(template["bigrams"]).between(size * ratio, size / ratio)

    def score_template(template: Column) -> Column:
        overlap = F.size(array_intersect(bigrams, template["bigrams"]))
        dice = 2 * overlap / (size + F.size(template["bigrams"]))
        return struct((-dice).alias("rank"), template["licence"].alias("licence"))

    return array_min(
        transform(F.filter(templates, passes_length_filter), score_template)
    )


def _best_match_per_licence(hits: Column) -> Column:
    def get_best_match(licence: Column) -> Column:
        first_hit = element_at(
            hits, array_position(hits["licence"], licence).cast("int")
        )
        return struct(licence.alias("licence"), (-first_hit["rank"]).alias("dice"))

    return transform(array_distinct(hits["licence"]), get_best_match)
