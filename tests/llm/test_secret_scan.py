import hashlib
import random
import re

from huddle.llm.secret_scan import Scanner, secret_report

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS, HEX = re.compile(r"AKIA[A-Z0-9]+"), re.compile(r"[0-9a-f]+")
KINDS = ("assign", "access", "hex")


def expected(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in HEX.finditer(text) if len(m[0]) >= 24])


def test_scanner_equals_regular_expressions():
    # All credentials here are made up for the test.
    parts = ["password", "Secret", "token", "api_key", "APIKEY", "passwd", '"', "'", " ", ":", "=", "abcdef", "x1", "AKIA", "AKIA" * 6,
             "0123456789abcdef", "deadbeef", "Z9", "\n", "-", "A" * 16, "."]
    pick, scanner = random.Random(4), Scanner()
    for _ in range(4000):
        text = "".join(pick.choices(parts, k=pick.randrange(1, 14)))
        got = [s for s in scanner.spans(text.encode()) if s[1] < 3]
        assert got == expected(text), text
    assert len(scanner.spans(b"-----BEGIN RSA PRIVATE KEY----- xoxb-123456789012")) == 2
    assert scanner.spans(b"") == []


def test_report_over_whole_table(spark, sf001):
    want = []
    for r in spark.read.parquet(f"{sf001}/documents.parquet").collect():
        spans = expected(r.text)
        listed = ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)
        want.append((r.doc_id, *[sum(s[1] == k for s in spans) for k in range(3)], hashlib.sha256(listed.encode()).hexdigest()))
    got = secret_report(spark, sf001).collect()
    assert sorted(tuple(r)[:5] for r in got) == sorted(want) and sum(r.n_assign for r in got) > 0
