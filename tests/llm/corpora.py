"""Helpers for building small synthetic corpora."""

import random
import re

from pyspark.sql.functions import lit

from tests.support import create_df

# Output and intermediate column names used by the operators that may collide with input columns.
CONFLICTING_COLUMNS = (
    "anchor content content_digest copies copy count end features findings fingerprint "
    "identity keeper key label licences matches n_tokens node row score shard size spans start "
    "target value weight"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed, num_words):
    """Generate sentences of random pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ri vo é ün sha ber".split()
    words = []
    for _ in range(num_words):
        word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        word = word.capitalize() if not words or words[-1].endswith(".") else word
        words.append(word + rng.choices(["", ",", "."], [16, 1, 2])[0])
    return " ".join(words)


def replace_random_words(text, seed, num_edits=1):
    """Return the text with up to ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def with_conflicting_columns(df):
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})


def create_documents_df(spark, records):
    """Create a multi-partition DataFrame of (doc_id, text) records plus conflicting columns."""
    df = create_df(spark, "doc_id bigint, text string", list(records))
    return with_conflicting_columns(df).repartition(3)


def edge_case_records(first_id=9000):
    """Return records with null, empty, whitespace-only, short, repetitive and very long texts."""
    texts = [None, "", " \t\n\x0b\x0c\r ", "one", "a b c\x1cd \x00 😀", "ha " * 3000]
    return list(
        enumerate([*texts, "x" * 5000, generate_prose("long", 70_000)], first_id)
    )


def sort_records(records):
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )
