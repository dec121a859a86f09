"""Test secret scanning. All credentials are synthetic, generated from random characters."""

import random
import re
import string

import pytest
from pyspark.sql.functions import avg, col, expr, lit, size, when

from tests.llm.corpora import (
    create_documents_df,
    sort_records,
    edge_case_records,
    generate_prose,
)
from tests.support import collect_as_dict, get_physical_plan, rows
from tillbook.llm import queries
from tillbook.llm.secret_examples import generate_synthetic_findings
from tillbook.llm.secret_features import extract_candidate_features
from tillbook.llm.secret_scan import (
    MASK,
    fit_secret_forest,
    list_candidates,
    scan_secrets,
)


def random_string(length, alphabet=string.ascii_letters + string.digits, seed=0):
    return "".join(random.Random(length + seed).choices(alphabet, k=length))


HEX_TOKEN = random_string(40, "0123456789abcdef")
PEM_BOUNDARY = "-----{} RSA PRIVATE KEY-----"
KEY = [
    PEM_BOUNDARY.format("BEGIN"),
    *(random_string(64, seed=n) for n in range(4)),
    PEM_BOUNDARY.format("END"),
]
PEM_ENCRYPTION_HEADERS = [
    "Proc-Type: 4,ENCRYPTED",
    f"DEK-Info: AES-128-CBC,{HEX_TOKEN[:32].upper()}",
    "",
]
SECRETS = [
    ('é😀 token = "{}" and on', HEX_TOKEN),
    ("password={}. Next", HEX_TOKEN[:18]),
    ("DB_PASSWORD: {}\n", random_string(14)),
    ('connect("{}")', "AKIA" + random_string(16, string.ascii_uppercase)),
    ("use {} here", "ghp_" + random_string(36)),
    ('"Authorization: Bearer {}"', random_string(48)),
    ("myApplicationClientSecret={}", random_string(32)),
    ('url = "mysql://admin:{}@db.invalid/main"', random_string(12, seed=1)),
    (
        "a\n{}\nb",
        "\n".join(
            [
                PEM_BOUNDARY.format("BEGIN"),
                random_string(640),
                PEM_BOUNDARY.format("END"),
            ]
        ),
    ),
    ("a\n{}\nb", "\n".join([KEY[0], *PEM_ENCRYPTION_HEADERS, *KEY[1:]])),
    (
        "{}",
        "\n".join([KEY[0], "Version: 1.4 (Linux)", "", *KEY[1:]]).replace(
            "KEY", "KEY BLOCK"
        ),
    ),
    ("# {}\nb", "\n# ".join(KEY)),
    ('pem = "{}";', '\\n" +\n  "'.join(KEY)),
    ("{}\nand the rest was cut off", "\n".join([*KEY[:3], KEY[3][:9]])),
    ("<password>{}</password>", random_string(12, seed=3)),
    ("password      =   {}", random_string(12, seed=3)),
    ("password:\t{}", random_string(12, seed=3)),
]
NON_SECRETS = [
    f"commit {HEX_TOKEN} fixes it",
    f'sha256 = "{random_string(64, "0123456789abcdef")}"',
    "request_id: 123e4567-e89b-12d3-a456-426614174000",
    'api_key = "your_api_key_here"',
    'password = "${DB_PASSWORD}"',
    "token=ghp_" + "x" * 36,
    "class HttpRequestHandlerFactory2 is new",
    "call +1 (017) 555-7713 about 9807915762804490 or write to a.34@mail7.example.com",
    f"A key file starts with {KEY[0]} and after many lines ends with {KEY[-1]} as its last.",
    f"<commit>{HEX_TOKEN}</commit><key>ApplicationName</key><date>2020-01-01</date>",
    generate_prose(1, 500),
]


@pytest.fixture(scope="module")
def forest(spark):
    return fit_secret_forest(generate_synthetic_findings(spark))


def test_forest_is_accurate_on_holdout_findings(spark, forest):
    features = extract_candidate_features(
        *map(col, ("value", "before", "after", "path"))
    )
    holdout_df = generate_synthetic_findings(spark, 2000, seed=99).withColumn(
        "features", features
    )
    is_correct = (expr(forest.sql("features")) >= 0.5) == col("is_secret")
    accuracy_by_label = rows(
        holdout_df.groupBy("is_secret").agg(avg(is_correct.cast("int")))
    )
    assert [accuracy > 0.97 for _, accuracy in accuracy_by_label] == [True, True]


def test_secrets_are_located_and_masked(spark, forest):
    docs_df = create_documents_df(
        spark, enumerate(template.format(secret) for template, secret in SECRETS)
    )
    scanned_df = scan_secrets(docs_df, forest)
    assert collect_as_dict(
        scanned_df, "doc_id", "findings.start", "findings.length", "redacted"
    ) == {
        doc_id: ([template.index("{}")], [len(secret)], template.format(MASK))
        for doc_id, (template, secret) in enumerate(SECRETS)
    }
    assert not re.search("Python|Arrow|UDF", get_physical_plan(scanned_df))


def test_non_secrets_and_edge_cases_are_not_redacted(spark, forest):
    records = [
        *enumerate(NON_SECRETS),
        (0, NON_SECRETS[0]),
        (None, NON_SECRETS[0]),
        *edge_case_records(),
    ]
    scanned_df = scan_secrets(create_documents_df(spark, records), forest)
    assert rows(scanned_df, "doc_id", "redacted") == sort_records(records)
    assert scanned_df.filter("doc_id < 8 AND n_candidates = 0").count() == 0
    assert scan_secrets(create_documents_df(spark, []), forest).count() == 0


def test_file_path_determines_whether_example_value_is_flagged(spark, forest):
    docs_df = create_documents_df(
        spark, enumerate([f'token = "{HEX_TOKEN}" # example'] * 2)
    )
    docs_df = docs_df.withColumn(
        "file", when(col("doc_id") == 0, "docs/intro.md").otherwise(".env")
    )
    scanned_df = scan_secrets(docs_df, forest, path="file")
    assert rows(scanned_df, "doc_id", size("findings")) == [(0, 0), (1, 1)]


def test_masks_every_secret_in_large_key_dump(spark, forest):
    text = "".join(f'secret = "{random_string(32, seed=n)}"\n' for n in range(1500))
    (row,) = scan_secrets(create_documents_df(spark, [(1, text)]), forest).collect()
    assert row.redacted == f'secret = "{MASK}"\n' * 1500
    assert [finding.start for finding in row.findings] == list(range(10, len(text), 44))


def test_multi_megabyte_blob_is_single_candidate(spark, forest):
    scanned_df = scan_secrets(
        create_documents_df(spark, [(1, random_string(1000) * 2000)]), forest
    )
    assert rows(scanned_df, "n_candidates") == [(1,)]


def test_handles_very_long_keys_repeated_pem_boundaries_and_dotted_names(spark, forest):
    texts = [
        "\n- ".join([KEY[0], *KEY[1:2] * 20_000, last_line])
        for last_line in (KEY[-1], KEY[1])
    ]
    texts += [f"{KEY[0]} no\n" * 20_000, "name." * 200_000]
    scanned_df = scan_secrets(create_documents_df(spark, enumerate(texts)), forest)
    assert rows(scanned_df, "doc_id", "redacted") == list(
        enumerate([MASK, MASK, *texts[2:]])
    )


def test_trains_custom_forest_from_labeled_candidates(spark):
    texts = [
        f"{('licence', 'token')[n % 2]}={random_string(24, '0123456789AB', n)}"
        for n in range(80)
    ]
    docs_df = create_documents_df(spark, enumerate(texts))
    candidates_df = list_candidates(docs_df.filter("doc_id < 60"))
    custom_forest = fit_secret_forest(
        candidates_df.withColumn("is_secret", col("before") == "licence=")
    )
    flagged_df = scan_secrets(docs_df.filter("doc_id >= 60"), custom_forest).filter(
        "size(findings) > 0"
    )
    assert rows(flagged_df, "doc_id") == [(n,) for n in range(60, 80, 2)]
    with pytest.raises(ValueError, match="both labels"):
        fit_secret_forest(candidates_df.withColumn("is_secret", lit(True)))


def test_query_finds_only_assigned_tokens_in_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    records = rows(queries.read_table(spark, data_dir, "documents"), "doc_id", "text")
    expected = [
        (doc_id, len(re.findall(r'(?i)"[0-9a-f]{40}"', text)))
        for doc_id, text in records
    ]
    assert (
        rows(queries.secret_findings(spark, data_dir), "doc_id", "n_secrets")
        == expected
    )
