"""Exact and near duplicates against brute force over small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa
import pytest

from lectern.llm import near
from lectern.llm.exact import exact_duplicates
from lectern.llm.near import similar_documents

SCHEMA = "doc_id long, text string, id string, digest long, size long, part int"


def _docs(spark, rows):
    """Rows with extra columns named like columns the jobs make for themselves."""
    return spark.createDataFrame([(i, t, "x", 1, 2, 3) for i, t in rows], SCHEMA)


def _variants(seed: int, groups: int, copies: int, edits: int, words: int) -> list[str]:
    rnd, out = random.Random(seed), []
    for g in range(groups):
        base = [f"w{rnd.randrange(10 ** 6)}" for _ in range(words)]
        for _ in range(copies):
            text = list(base)
            for _ in range(rnd.randrange(edits + 1)):
                text[rnd.randrange(words)] = f"e{rnd.randrange(10 ** 6)}"
            out.append(" ".join(text))
    return out


def _components(rows, similarity: float, width: int) -> dict:
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(w[i:i + width]) for i in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} - {()}

    sets, label = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            both = len(sets[a] & sets[b])
            if a < b and both and both >= similarity * (len(sets[a]) + len(sets[b]) - both) - 1e-9 and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {i: low if c == high else c for i, c in label.items()}
    return {i: (len(sets[i]), label[i]) for i in ids}


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_duplicates(spark, keep):
    texts = ["a", "a", "A", "", None, "a ", "long " * 50_000, "long " * 50_000] + ["copy"] * 300
    rows = list(enumerate(texts))
    got = {r.id: r for r in exact_duplicates(_docs(spark, rows), keep=keep, fan_in=2).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        same = [j for j, t in rows if (t or "") == (text or "")]
        best = min(same) if keep == "smallest" else max(same)
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        assert got[i] == (i, best, len(same), i == best, digest)
    assert exact_duplicates(_docs(spark, [])).count() == 0


@pytest.mark.parametrize(("similarity", "width"), [(0.9, 3), (0.8, 5)])
@pytest.mark.parametrize("limit", [4_000, 20])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, similarity, width, limit):
    monkeypatch.setattr(near, "BLOCK_DOCS", limit)  # 20 cuts the groups into bands and blocks
    texts = _variants(1, 4, 12, 4, 120) + _variants(2, 10, 4, 2, 14) + _variants(3, 1, 60, 3, 200) + _variants(4, 6, 3, 1, 4)
    texts += ["", None, "  \n", "one", "One", "one two", "ONE TWO", "one two three", "x " * 3_000, "x " * 3_001] + ["same text as others"] * 30
    rows = list(enumerate(texts, 100))
    got = {r.id: (r.n_shingles, r.component_id) for r in similar_documents(_docs(spark, rows), similarity, width).collect()}
    assert got == _components(rows, similarity, width)


def test_only_likely_near_duplicates_report_parts(spark):
    # Made-up texts: the first two link, the third shares one passage with them, the others nothing.
    a, b, c, d = (" ".join(_variants(seed, 1, 1, 0, 300)) for seed in range(5, 9))
    texts = pa.array([a, f"{a} more", b[:-len(b) // 5] + a[:len(a) // 5], c, d])
    batch = pa.RecordBatch.from_arrays([pa.array(range(5)), texts], names=["id", "text"])
    groups = pa.Table.from_batches(near._short_parts(5, 0.8, 3)(iter([batch, batch.slice(3, 1)]))).to_pylist()
    again = [near._repeated(pa.table({"parts": [r["parts"] for r in groups if r["group"] == g]})) for g in range(3)]
    hashes = spark.createDataFrame([(h,) for t in again for h in t.column("hash").to_pylist()], "hash long")
    sent = next(near._parts(5, 0.8, near._bitmap(hashes, 1 << 20), 1 << 20)(iter([batch])))
    # The fourth text came a second time; alone in its batch, it still reports its parts.
    assert set(sent.column("id").to_pylist()) == {0, 1, 3}


def test_near_duplicates_without_ids_or_rows(spark):
    assert similar_documents(_docs(spark, [])).count() == 0
    rows = [(None, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f")]
    got = sorted(similar_documents(_docs(spark, rows)).collect(), key=str)
    assert [tuple(r) for r in got] == [(1, 2, 1), (2, 2, 1), (2, 2, 1), (None, 2, None)]
