"""Places of personal data and secrets in whole corpora, against the same patterns in plain Python."""

from __future__ import annotations

import hashlib
import re

import pytest

from lectern.llm.queries import personal_data_report, secrets_report


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(_digits(m[0])) <= 19 and _luhn(_digits(m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(_digits(m[0])) <= 15),
}
SECRET = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 12),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
}


@pytest.mark.parametrize("report, patterns", [(personal_data_report, PERSONAL), (secrets_report, SECRET)])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_reports_equal_plain_patterns(spark, report, patterns, folder, request):
    folder = request.getfixturevalue(folder)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    rows = {r.doc_id: r for r in report(spark, folder).collect()}
    assert rows.keys() == texts.keys()
    total = 0
    for doc, text in texts.items():
        found = sorted((m.start(), rank, kind, m.end()) for rank, (kind, (pattern, valid)) in enumerate(patterns.items())
                       for m in re.finditer(pattern, text) if valid(m))
        spans = [f"{kind}:{start}:{end}" for start, _, kind, end in found]
        assert rows[doc].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(rows[doc].spans.split(","))
        for kind in patterns:
            assert rows[doc][f"n_{kind}"] == sum(f[2] == kind for f in found)
        total += len(found)
    assert total
