"""Secret scanning tests. All keys and passwords are fake and grant no access."""

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from tests.llm.support import documents, random_text
from tests.support import (
    assert_same_rows,
    final_plan,
    create_df,
    run_sql,
    collect_tuples,
)
from tidemill.llm import queries, secret_scan
from tidemill.llm.corpus import read_table
from tidemill.llm.secret_scan.features import feature_array

HEX = "9f2c4e81d07ab35f6c1e8d94b2a7053fe6d1c480"
MIXED = "q7Zp2LxV9mKd4TbW8nRc3YhF6sJg1UeA"
SECRETS = [
    ('token = "{}"', HEX),
    ("export SERVICE_API_KEY={} now", MIXED),
    ("😀 I found {} in a log.", f"ghp_{MIXED}"),
    ('{{"password": "{}"}}', "Tr0ub4dor&3"),
    ("mysql://root:{}@db.example/shop", "s3cr3tPw"),
    (
        "{}\nrest",
        f"-----BEGIN RSA PRIVATE KEY-----\n{MIXED}\n{MIXED}\n-----END RSA PRIVATE KEY-----",
    ),
    (random_text(1, 50_000) + " secret: {}", MIXED),
    ('api_key = "{}"', "a8Fk2Lq9Zx4Rt7"),
    ("password" + " " * 70 + '= "{}"', "Xk9fP2qaL7zW"),
    ("['password' => '{}', 'user' => 'ada']", "Xk9fP2qaL7zW"),
    ('password := "{}"', "Xk9fP2qa;qL7zWu81"),
    ("db:\n  password:\t{}\n  port: 5432", "Xk9fP2qaL7zW"),
    ("<user>ada</user><password>{}</password>", "Xk9fP2qaL7zW"),
    ('production_database_password="{}"', "Xk9,fP2;qL7zW"),
    ('settings["pwd"] = "{}"', 'Xk9\\"fP2 qL7zW'),
    ("Server=db;Password={};Timeout=30", "Xk9#fP2qL7"),
    ('auth_url = "https://ada:{}@shop.example/"', MIXED * 9),
    ('command: "export TOKEN={} && run"', MIXED),
    ('password = "{}"', "correcthorse"),
    ("DB_PASSWORD={}", "123456"),
    ("postgres://app:{}@db/shop", "letmein"),
    ("mysql -u root -p{} shop", "S3cr3tPw9"),
    ("psql --password {} shop", "S3cr3tPw9x"),
    ("curl -u admin:{} https://shop.example", "S3cr3tPw9"),
    ("define('DB_PASSWORD', '{}');", "Xk9fP2;qaL7"),
    ('connection.setPassword("{}");', "Xk9fP2qaL7"),
    ('environ.setdefault("API_TOKEN", "{}")', "a8Fk2Lq9Zx4Rt7"),
    ("The password is {}.", "Xk9fP2qaL7"),
    ("machine shop login ada password {}", "Xk9fP2qaL7"),
    ("CREATE USER ada IDENTIFIED BY '{}';", "Xk9fP2qaL7"),
    ('SECRET_KEY = b"{}"', "Xk9fP2qaL7!z"),
    ('{{\\"password\\": \\"{}\\", \\"user\\": \\"ada\\"}}"', "Xk9fP2qaL7"),
    ('password =\n    "{}"', "Xk9fP2qaL7"),
    ('password: str = "{}"', "Xk9,fP2qaL7"),
    ("- name: DB_PASSWORD\n  value: {}", "Xk9#fP2qaL7"),
    ('<property name="password" value="{}"/>', "Xk9;fP2qaL7"),
]
NON_SECRETS = [
    f"fixed in commit {HEX}.",
    'api_key = "YOUR_OWN_API_KEY_GOES_HERE"',
    "password = ${ADMIN_PASSWORD}",
    "token = AbstractRequestHandlerFactory()",
    "the Donaudampfschifffahrtsgesellschaft has 4845168114407329 shares",
    "https://shop.example/docs/getting-started/first-steps",
    'Note: meet at 12:30. The key: patience. {"key": "Enter", "size": 10, "token": null}',
    'password = None\nlabels = {"password": "Enter your password"}',
    "password: required\npassword = typed\nlogin(password=newPassword2)\nDB_PASSWORD=false",
    'password_field = "userpass"\npassword_reset_timeout = 259200\n{"password": "Password"}',
    "The password is incorrect. Change your password 90 days after the key 2024 report.",
    'Press the key "Escape" or the key F12, then run mkdir -pv logs and mysql -u root -p shop.',
    "a" * 100_000,
    "a" + " " * 100_000,
    "",
    None,
]
TEXTS = [template.format(secret) for template, secret in SECRETS] + NON_SECRETS


@pytest.fixture(scope="module")
def forest(spark):
    return secret_scan.train_forest(secret_scan.starter_findings(spark))


def test_redacts_secrets_and_preserves_non_secrets(spark, forest):
    docs = documents(spark, TEXTS, source=None)
    redacted = secret_scan.redact_secrets(docs.union(docs), forest)
    expected = [template.format("[REDACTED]") for template, _ in SECRETS] + NON_SECRETS
    assert redacted.columns == docs.columns
    assert_same_rows(redacted.select("doc_id", "text"), [*enumerate(expected)] * 2)


def test_findings_report_secret_offsets(spark, forest):
    texts = [*TEXTS, f"commit {HEX}, token={HEX} and token={MIXED}"]
    findings = (
        secret_scan.list_findings(documents(spark, texts), forest)
        .filter("is_secret")
        .collect()
    )
    assert sorted(row.value for row in findings) == sorted(
        [HEX, MIXED, *(secret for _, secret in SECRETS)]
    )
    assert all(texts[row.doc_id].startswith(row.value, row.start) for row in findings)


def test_long_candidate_values_are_not_truncated(spark, forest):
    value = "a.b" * 50_000
    texts = [
        template.format(value)
        for template in ("key={}", "pwd: '{}'", "ftp://me:{}@host")
    ]
    findings = secret_scan.list_findings(documents(spark, texts), forest)
    assert collect_tuples(findings.select("value")) == [(value,)] * 3


def test_keys_assigned_to_long_names_are_redacted(spark, forest):
    # These fake keys have no vendor prefix, so detection depends on the variable name alone.
    assignments = [
        ("AWS_SECRET_ACCESS_KEY={}", f"{MIXED}k5Vd0PzH"),
        ("aws_secret_access_key = {}", f"{MIXED}k5Vd0PzH"),
        ("TWILIO_AUTH_TOKEN={}", HEX[:32]),
    ]
    lines = [template.format(key) for template, key in assignments]
    expected = [template.format("[REDACTED]") for template, _ in assignments]
    redacted = secret_scan.redact_secrets(
        documents(spark, [*lines, "\n".join(lines)]), forest
    )
    texts = [row.text for row in redacted.orderBy("doc_id").collect()]
    assert texts == [*expected, "\n".join(expected)]


def test_context_window_includes_adjacent_candidates(spark, forest):
    # Fake keys and passwords, close enough to fall in each other's context windows.
    texts = [f"{HEX}={MIXED}=={HEX} 😀 {MIXED}{' é' * 40} {HEX}", "://:abc@" * 60]
    findings = secret_scan.list_findings(documents(spark, texts), forest).collect()
    assert len(findings) == 65
    for row in findings:
        text = texts[row.doc_id]
        end = row.start + len(row.value)
        assert (row.before, row.after) == (text[: row.start][-48:], text[end:][:48])


def test_detects_sample_tokens_in_jvm_without_shuffle(spark, tables, forest):
    scanned = secret_scan.scan_documents(read_table(spark, tables, "documents"), forest)
    expected_sql = "SELECT doc_id, len(regexp_extract_all(text, '(?i)token = \"\\w{40}')) FROM documents"
    assert_same_rows(
        scanned.select("doc_id", "n_secrets"), run_sql(tables, expected_sql)
    )
    assert not any(
        node in final_plan(scanned) for node in ("Exchange", "Python", "Arrow", "UDF")
    )
    assert (
        collect_tuples(secret_scan.scan_documents(documents(spark, []), forest)) == []
    )


def test_query_scores_match_fitted_model(spark, tmp_path, monkeypatch):
    models = []
    original_fit = RandomForestClassifier.fit

    def fit_and_capture(*args):
        models.append(original_fit(*args))
        return models[-1]

    monkeypatch.setattr(RandomForestClassifier, "fit", fit_and_capture)
    docs = documents(spark, TEXTS).select("doc_id", "text", "source")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    scanned = queries.secret_findings(spark, str(tmp_path)).filter("n_candidates > 0")

    candidates = secret_scan.list_findings(docs, secret_scan.Forest(("0D",)))
    features = feature_array(*map(F.col, ("value", "before", "after", "path")))
    predictions = models[0].transform(
        candidates.withColumn("features", array_to_vector(features))
    )
    score = vector_to_array("probability")[1]
    expected = predictions.groupBy("doc_id").agg(
        F.count("*"), F.count_if(score >= 0.5), F.max(score)
    )
    assert_same_rows(
        scanned.select("doc_id", "n_candidates", "n_secrets", "max_score"), expected
    )


def test_forest_learns_from_reviewed_findings_and_requires_both_classes(spark):
    rows = [
        (HEX, "key=", None, path, path == ".env")
        for path in [".env", "tests/a.py"] * 20
    ]
    schema = "value string, before string, after string, path string, is_secret boolean"
    reviewed = create_df(spark, schema, [*rows, (None,) * 5])
    forest = secret_scan.train_forest(reviewed, trees=30)
    for path in (".env", "tests/b.py"):
        scanned = secret_scan.scan_documents(
            documents(spark, [f"key={HEX}"], path), forest
        )
        assert scanned.first().has_secret == (path == ".env")
    with pytest.raises(ValueError, match="both"):
        secret_scan.train_forest(reviewed.filter(F.col("is_secret")))
