"""Synthetic labelled findings to bootstrap training until a team has reviewed enough real ones.

They are generated from the published formats of credentials and of similar-looking non-secrets.
Every value is randomly generated; none is or was a real credential.
"""

from __future__ import annotations

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.secret_features import DICTIONARY, ISSUER_PREFIXES, PLACEHOLDER_WORDS

_HEX = "0123456789abcdef"
_UPPERCASE_ALPHANUMERIC = string.ascii_uppercase + string.digits
_BASE62 = string.ascii_letters + string.digits
_BASE64 = _BASE62 + "+/"

# Variable names, assignment syntaxes and file paths that make up a value's context.
_SECRET_NAMES = (
    "access_token api_key apiKey auth client_secret password pwd secret token".split()
)
_NON_SECRET_NAMES = (
    "build checksum class commit etag file id public_key request_id sha256 uuid".split()
)
_ASSIGNMENT_TEMPLATES = (
    *('{} = "', "{} = '", '{}="', '"{}": "'),
    *("{}=", "{}: ", "{} = ", "{} ", "{}:\t", "{}    =    ", "<{}>"),
)
# Private key headers, and the line separators used in key files, comments and source code.
_KEY_HEADERS = ("Proc-Type: 4,ENCRYPTED", "Version: 2.0", "Comment: keep your key safe")
_KEY_LINE_SEPARATORS = (
    "\n",
    "\n",
    "\r\n",
    "\\n",
    " ",
    "\n    ",
    "\n# ",
    '\\n" +\n    "',
)
_PRODUCTION_PATHS = (
    None,
    None,
    "app/client.py",
    "config/settings.yml",
    ".env",
    "deploy/run.sh",
    "web",
)
_EXAMPLE_PATHS = (
    "README.md",
    "docs/tutorial.md",
    "examples/login.js",
    "tests/fixtures/user.json",
)


class _FindingGenerator(random.Random):
    """Generates random findings as (before, value, after, path, is_secret) tuples."""

    def letters(self, alphabet: str, *lengths: int) -> str:
        return "".join(self.choices(alphabet, k=self.choice(lengths)))

    def words(self, count: int) -> list[str]:
        return self.choices(
            [w for w in DICTIONARY if w not in PLACEHOLDER_WORDS], k=count
        )

    def random_string(self) -> str:
        alphabet = self.choice(
            [_HEX, _HEX, _HEX.upper(), _UPPERCASE_ALPHANUMERIC, _BASE62, _BASE64]
        )
        value = self.letters(alphabet, 12, 16, 18, 20, 24, 32, 40, 44, 64)
        # Long random strings sometimes contain a short word, which does not make them identifiers.
        if alphabet in (_BASE62, _BASE64) and len(value) >= 20 and self.random() < 0.2:
            return (
                value[:8]
                + self.choice([w for w in DICTIONARY if len(w) == 4])
                + value[12:]
            )
        return value

    def password(self) -> str:
        human_password = f"{self.letters(string.ascii_lowercase, 6, 9).title()}{self.randrange(10, 9999)}"
        return self.choice(
            [human_password, self.letters(_BASE62 + "!#$%*", 8, 10, 12, 16)]
        )

    def private_key(self) -> str:
        key_type = self.choice(
            ["PRIVATE KEY", "RSA PRIVATE KEY", "PGP PRIVATE KEY BLOCK"]
        )
        lines = [
            f"-----BEGIN {key_type}-----",
            *self.sample(_KEY_HEADERS, self.randint(0, 2)),
        ]
        lines += [
            self.letters(_BASE64, 64) for _ in range(self.choice([1, 2, 3, 5, 13, 26]))
        ]
        lines += [f"-----END {key_type}-----"] * (self.random() < 0.8)
        return self.choice(_KEY_LINE_SEPARATORS).join(lines)

    def issued_token(self) -> str:
        prefix = self.choice([*ISSUER_PREFIXES, "AKIA"])
        if prefix == "eyJ":
            return prefix + ".".join(
                self.letters(_BASE62, 20, 43, 80) for _ in range(3)
            )
        if prefix.isupper():
            return prefix + self.letters(_UPPERCASE_ALPHANUMERIC, 16)
        return prefix + self.letters(_BASE62, 20, 24, 36, 48)

    def uuid(self) -> str:
        return "-".join(self.letters(_HEX, length) for length in (8, 4, 4, 4, 12))

    def identifier(self) -> str:
        words = [
            *self.words(self.randint(2, 4)),
            self.letters(string.digits, 0, 1, 2, 4),
        ]
        joined = self.choice("_-/.").join(filter(None, words))
        return self.choice([joined, joined.upper(), "".join(map(str.title, words))])

    def placeholder(self) -> str:
        name = self.choice(_SECRET_NAMES)
        word = self.choice(PLACEHOLDER_WORDS)
        masked = self.choice(["", *ISSUER_PREFIXES]) + self.choice(
            "xX0*"
        ) * self.randint(16, 40)
        example_token = f"{self.choice(ISSUER_PREFIXES)}{self.letters(_UPPERCASE_ALPHANUMERIC, 9)}EXAMPLE"
        named_placeholders = [
            f"{word}_{name}_here",
            f"<{word}-{name}>",
            f"${{{name.upper()}}}",
            f"{word}123",
        ]
        return self.choice([masked, masked, example_token, *named_placeholders])

    def number(self) -> str:
        date = f"20{self.randint(10, 30)}-0{self.randint(1, 9)}-{self.randint(10, 28)}"
        ip_address = ".".join(str(self.randrange(256)) for _ in range(4))
        serial_numbers = [
            self.letters(string.digits, length) for length in (10, 16, 19)
        ]
        return self.choice([date, ip_address, *serial_numbers])

    def placed(
        self, value: str, names: list[str] | None = None
    ) -> tuple[str, str, str]:
        """Embed a value in random text, as an assignment to one of ``names`` if provided."""
        before, after = (self.letters("aeinorst  ", 0, 12, 30) for _ in range(2))
        name = self.choice([str, str, str.upper])(self.choice(names)) if names else ""
        assignment_prefix = (
            self.choice(_ASSIGNMENT_TEMPLATES).format(name) if names else ""
        )
        closing_quote = (
            assignment_prefix[-1] if assignment_prefix.endswith(("'", '"')) else ""
        )
        return f"{before} {assignment_prefix}", value, f"{closing_quote} {after}"

    def finding(self) -> tuple:
        any_names = self.choice([_SECRET_NAMES, _NON_SECRET_NAMES, None])
        non_secret_names = self.choice([_NON_SECRET_NAMES, None])
        secret = self.choice(
            [self.random_string] * 5 + [self.password] * 2 + [self.uuid]
        )()
        non_secret = self.choice(
            [self.random_string, self.random_string, self.uuid, self.number]
        )()
        path = self.choice(_PRODUCTION_PATHS + _EXAMPLE_PATHS)
        example_path = self.choice(_EXAMPLE_PATHS)
        before, _, after = self.placed(secret, _SECRET_NAMES)
        placeholder_comment = f"{after[:1]} # {self.choice(PLACEHOLDER_WORDS)}"
        weighted_findings = [
            (8, (before, secret, after, path, True)),
            (
                1,
                (
                    before,
                    secret,
                    placeholder_comment,
                    self.choice(_PRODUCTION_PATHS),
                    True,
                ),
            ),
            (4, (*self.placed(self.issued_token(), any_names), path, True)),
            (1, (*self.placed(self.private_key(), any_names), path, True)),
            (
                1,
                (
                    f"postgres://{self.words(1)[0]}:",
                    secret,
                    "@db:5432/main",
                    path,
                    True,
                ),
            ),
            (8, (*self.placed(non_secret, non_secret_names), path, False)),
            (3, (*self.placed(self.identifier(), any_names), path, False)),
            (3, (*self.placed(self.placeholder(), _SECRET_NAMES), path, False)),
            (1, (before, secret, placeholder_comment, example_path, False)),
        ]
        weights, findings = zip(*weighted_findings)
        return self.choices(findings, weights)[0]


def generate_synthetic_findings(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate findings with ``before``, ``value``, ``after``, ``path`` and an ``is_secret`` label."""
    generator = _FindingGenerator(seed)
    columns = zip(*(generator.finding() for _ in range(count)))
    column_names = ["before", "value", "after", "path", "is_secret"]
    return spark.createDataFrame(
        pa.table([pa.array(column) for column in columns], column_names)
    )
