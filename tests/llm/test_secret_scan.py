"""Secret scans. All keys are made up for the tests."""

import base64
import hashlib

from made_texts import ODD_TEXTS, documents, prose

from basketlens.llm import secret_scan

KEYS = [hashlib.sha256(f"made-up {i}".encode()).hexdigest()[:40] for i in range(6)]


def test_keys_are_found_and_cut_out(spark):
    texts = [f'{prose(1, 20)}\ntoken = "{KEYS[0]}"\n', f"commit {KEYS[1]} by me", f"api_key: {KEYS[2]} and sha256:{KEYS[3]}",
             "token = your-token-here-12345", prose(2, 200), *ODD_TEXTS, f"password = '{KEYS[4]}'"]
    docs = documents(spark, texts, "place places text_hash value score row")
    scanned = secret_scan.secret_scan(docs)
    clean = {r["doc_id"]: r for r in secret_scan.redact(docs, scanned).collect()}
    want = list(texts)
    for i, key in ((0, KEYS[0]), (2, KEYS[2]), (len(texts) - 1, KEYS[4])):
        want[i] = texts[i].replace(key, secret_scan.PLACEHOLDER)
    assert [clean[i]["text"] for i in range(len(texts))] == want
    assert clean[0]["place"] == clean[0]["row"] == 7


def test_whole_secrets_are_cut_out(spark):
    lines = [base64.b64encode(hashlib.sha512(f"made-up {i}".encode()).digest()).decode()[:64] for i in range(9)]
    web = ".".join(["eyJhbGciOiJIUzI1NiJ9", lines[0].replace("/", "_").replace("+", "-"), lines[1][:43].replace("/", "_")])
    block = "-----BEGIN RSA PRIVATE KEY-----\n" + "\n".join(lines) + "\nQUJD\n-----END RSA PRIVATE KEY-----"
    bare = "sk_" + KEYS[5][:24]
    secrets = [("Authorization: Bearer ", web, "\n"), ("we were given ", web, " today"), ("key file:\n", block, "\nend"),
               ("You can log in with ", bare, " from now on"), ('password = "', "hunter2", '"'),
               ("secret: '", "QwertzuiopAsdf", "'"), (f"token = '{KEYS[0]}' or '", KEYS[1], "'")]
    kept = ["Author: Johnson wrote this", "password: required", "see https://www.example.com/news/2020-garden-stories-12",
            f"api_key: none, sha256: {KEYS[2]}"]
    docs = documents(spark, [a + b + c for a, b, c in secrets] + kept)
    clean = [r["text"] for r in secret_scan.redact(docs, secret_scan.secret_scan(docs)).orderBy("doc_id").collect()]
    assert clean == [a.replace(KEYS[0], "<secret>") + "<secret>" + c for a, _, c in secrets] + kept


def test_repeated_ids_and_rows(spark):
    rows = [(1, f"token = '{KEYS[0]}'"), (1, f"token = '{KEYS[0]}'"), (1, "other"), (None, f"token = '{KEYS[1]}'")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = secret_scan.redact(docs, secret_scan.secret_scan(docs)).collect()
    assert sorted(r["text"] for r in got) == ["other"] + ["token = '<secret>'"] * 3


def test_own_findings_train_the_forest(spark):
    rows = [(KEYS[i % 6] + str(i), "ticket " if i % 2 else "token = ", " ", "a", i % 2) for i in range(200)]
    findings = spark.createDataFrame(rows, "value string, before string, after string, path string, label int")
    docs = documents(spark, [f"token = {KEYS[0]}"])
    assert not secret_scan.secret_scan(docs, findings).first()["is_secret"]


def test_empty_table(spark):
    docs = documents(spark, [])
    assert secret_scan.redact(docs, secret_scan.secret_scan(docs)).collect() == []
