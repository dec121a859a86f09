"""Patterns that match candidate credentials, and the features a forest uses to classify them."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    greatest,
    least,
    lit,
    regexp_replace,
    size,
    split,
)

# Number of context characters on each side of a candidate.
CONTEXT_CHARS = 48

# Published prefixes of access keys and tokens.
ISSUER_PREFIXES = (
    "AKIA ASIA AIza eyJ ghp_ gho_ ghs_ glpat- hf_ npm_ pypi- sk- sk_live_ xoxb- xoxp-"
).split()
# Keywords in the names of credentials, and in the names of random-looking but public values.
SECRET_WORDS = "apikey auth bearer credential key pass pwd secret token".split()
PUBLIC_WORDS = (
    "checksum commit digest etag hash integrity md5 public revision sha uuid".split()
)
# Keywords that mark a value as a placeholder.
PLACEHOLDER_WORDS = (
    "changeme dummy example fake placeholder redacted sample todo xxxx your".split()
)
# Common words in identifiers. A value composed of them is an identifier, not a random string.
DICTIONARY = (
    "access account admin application array base buffer build cache change class client cloud code "
    "config connection content context control create data default delete development directory "
    "document element encode environment error event factory field file format function handler "
    "header here host image index input insert instance internal item length library list local "
    "login main manager message model module name network number object output package page parser "
    "password path private process production project provider reader release report request "
    "resource response result secret server service session setting source static storage stream "
    "string system table test text token type update user value view window word writer"
).split() + PLACEHOLDER_WORDS
# Path substrings that suggest real credentials, and those that suggest example values.
CONFIG_PATHS = "conf credential deploy docker env properties secret setting tfvars yaml yml".split()
EXAMPLE_PATHS = (
    "docs example fixture lock mock readme sample spec test tutorial vendor".split()
)


def _build_alternation(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(sorted(words, key=len, reverse=True))})"


_KEY_DELIMITER = r"[A-Z ]{0,24}PRIVATE KEY[A-Z ]{0,8}-----"
_KEY_HEADERS = r"(?:(?!-----)[\s\S]){0,400}?"
_KEY_LINE = r"[A-Za-z0-9+/=]{32,}+"
# A key with an END marker may have anything between its lines, such as comment markers or quotes.
_COMPLETE_KEY_TAIL = rf"(?:[^-]++|-(?!----))*+-----END {_KEY_DELIMITER}"
_TRUNCATED_KEY_TAIL = (
    rf"(?:(?:\\[nr]|\W){{1,24}}?{_KEY_LINE})*+(?:\R[A-Za-z0-9+/=]++(?=\R|\z))?"
)
_PRIVATE_KEY = rf"-----BEGIN {_KEY_DELIMITER}{_KEY_HEADERS}{_KEY_LINE}(?:{_COMPLETE_KEY_TAIL}|{_TRUNCATED_KEY_TAIL})"
_QUOTED_VALUE = (
    r"""(?<=["'])(?<=[=:>][ \t]{0,16}.)(?![a-z+]{2,20}://)[^\s"']{8,}+(?=["'])"""
)
_BARE_VALUE = r"(?=[A-Za-z_+.-]{0,256}+\d)(?<=[=:][ \t]{0,16}|\w>)[\w+.-][\w+/.!#$%*^~-]{6,}[\w+/]={0,2}"
_LONG_TOKEN = (
    rf"(?<![_+-])(?=[\w+/-]{{16}})(?:(?={_build_alternation(ISSUER_PREFIXES)})|(?<!/)(?!/)"
    r"(?=[\w+/-]*?(?:\d|[a-z][A-Z])))[\w+/-]++(?:\.[\w-]{16,}+){0,4}(?:={1,2}+(?![\w\"']))?"
)
_CANDIDATE_ALTERNATIVES = "|".join(
    [_PRIVATE_KEY, _QUOTED_VALUE, _BARE_VALUE, _LONG_TOKEN]
)
CANDIDATE_PATTERN = rf"(?<![A-Za-z0-9])(?=\S{{8}})(?:{_CANDIDATE_ALTERNATIVES})"

_CHAR_CLASSES = ("a-z", "A-Z", "0-9")
_CHAR_CLASS_TRANSITION = "|".join(
    [
        *(f"[{char_class}](?=[^{char_class}])" for char_class in _CHAR_CLASSES),
        "[^a-zA-Z0-9](?=[a-zA-Z0-9])",
    ]
)
# Matches the text between a keyword and the candidate: the rest of the name and the assignment.
_ASSIGNMENT_SUFFIX = r"""[\w-]{0,16}["']?(?: is|\s*[=:>]{1,2})?\s*["']?\z"""


def extract_candidate_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    """Return a candidate's features as an array of doubles. Nulls are treated as empty strings."""
    value, before, after, path = (
        coalesce(c, lit("")) for c in (value, before, after, path)
    )
    length = greatest(F.length(value), lit(1))

    def match_ratio(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(value, pattern, "")) / length

    def contains_any(
        text: Column, words: Iterable[str], suffix_pattern: str = ""
    ) -> Column:
        return text.rlike(f"(?i){_build_alternation(words)}{suffix_pattern}")

    alphabet = split(lit(string.printable), "")
    n_distinct_chars = size(F.filter(alphabet, lambda char: value.contains(char)))
    features = [
        length,
        match_ratio(_CHAR_CLASS_TRANSITION),
        match_ratio(r"(.)(?=\1)"),
        *(match_ratio(f"[{char_class}]") for char_class in _CHAR_CLASSES),
        match_ratio("[^a-zA-Z0-9]"),
        match_ratio("[0-9a-fA-F]"),
        match_ratio("[./:-]"),
        n_distinct_chars / least(length, lit(32)),
        match_ratio(f"(?i){_build_alternation(DICTIONARY)}"),
        value.rlike(f"^(?:{_build_alternation(ISSUER_PREFIXES)}|-----BEGIN)"),
        value.rlike(r"^[$%]?[<{(]|^\$[A-Z_]+$"),
        contains_any(value, PLACEHOLDER_WORDS),
        contains_any(path, CONFIG_PATHS),
        contains_any(path, EXAMPLE_PATHS),
        contains_any(before, SECRET_WORDS, _ASSIGNMENT_SUFFIX),
        contains_any(before, PUBLIC_WORDS, _ASSIGNMENT_SUFFIX),
        contains_any(concat_ws(" ", before, after), PLACEHOLDER_WORDS),
        before.rlike(r"""[=:>]\s*["']?\z"""),
        before.rlike(r"://[^\s/:]*:\z") & after.startswith("@"),
    ]
    return array(*(feature.cast("double") for feature in features))
