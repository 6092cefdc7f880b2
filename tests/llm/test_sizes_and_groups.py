"""Token counts, filter audits and vector clusters against plain versions of the same work."""

from __future__ import annotations

import hashlib
import os
import random
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lectern.llm import audit, tokens
from lectern.llm.clusters import build_tree, cluster_vectors, nearest_centroids
from lectern.llm.queries import filter_interactions, token_lengths, vector_clusters


@pytest.fixture(scope="module")
def tokenizer_json() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as source:
        return source.read()


def test_token_counts_equal_the_tokenizer(spark, tokenizer_json, monkeypatch):
    monkeypatch.setattr(tokens, "SLICE", 1_000)
    monkeypatch.setattr(tokens, "CACHED", 50)
    rnd = random.Random(1)
    odd = ["", None, " ", "  two  spaces \n\n x", "it's<|endoftext|> we'll <|endoftext|>", "\x1c a\x85 b　 c​ d",
           "漢字。" * 9_000, "a" * 300_000, "word " * 20_000, " " * 5_000 + "end", "é ñ 🙂 \U0001fadf x", "1234 5 6,7"]
    made = ["".join(rnd.choice(["a", "Th", " ", " ", "\n", "'s", "9", "é", "\xa0", "!", "漢", "\t"]) for _ in range(rnd.randrange(3_000)))
            for _ in range(200)]
    texts = odd + made
    docs = spark.createDataFrame([(i, t, 7, 7) for i, t in enumerate(texts)], "doc_id int, text string, id int, n_tokens int")
    whole = Tokenizer.from_str(tokenizer_json)
    rows = tokens.count_tokens(docs, tokenizer_json).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(whole.encode(text, add_special_tokens=False))), text[:50]
    assert tokens.count_tokens(docs.limit(0), tokenizer_json).count() == 0


def test_token_lengths_of_a_corpus(spark, sf001, tokenizer_json):
    whole = Tokenizer.from_str(tokenizer_json)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = token_lengths(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n = len(whole.encode(texts[r.doc_id], add_special_tokens=False))
        assert (r.n_tokens, r.over_limit) == (n, n > 512)


def _audit_plainly(docs: list[tuple], labels: dict[int, tuple[int, int]]) -> dict:
    """Run the five filters in every order, one document at a time."""
    first: dict[str, int] = {}
    for doc, text, _ in docs:
        if doc is not None:
            first[text or ""] = min(doc, first.get(text or "", doc))
    facts = []
    for doc, text, lang in docs:
        text = text or ""
        words = [w for w in text.replace("\t", " ").replace("\n", " ").split(" ") if w]
        facts.append((lang or "", {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": any(c in "#$%&*|" for c in text),
            "E": doc is not None and doc > first[text]}, *labels.get(doc, (0, 0))))
    out = {}
    for part in {f[0] for f in facts}:
        own, caught = [f for f in facts if f[0] == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                removed = [f for f in left if f[1][name]]
                left = [f for f in left if not f[1][name]]
                failing = [f for f in own if f[1][name]]
                caught[name] += len(removed)
                out[part, "".join(order), step] = [
                    len(left), len(removed), len(failing) - len(removed), sum(sum(f[1].values()) == 1 for f in failing),
                    sum(f[2] for f in removed), sum(f[3] for f in removed)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(caught[order[step - 1]])
    return out


def test_filter_audit_equals_running_every_order(spark, tmp_path):
    rnd = random.Random(2)
    words = ["one", "two", "Three", "FOUR", "five#", "six\tseven", "acht", "ñandú"]
    texts = [" ".join(rnd.choices(words + [f"w{i}" for i in range(rnd.choice([1, 300]))], k=rnd.choice([3, 150, 260])))
             for _ in range(60)] + ["", None, "w " * 400]
    docs = [(i, rnd.choice(texts), rnd.choice(["en", "en", "de", None])) for i in range(400)]
    docs += docs[:3] + [(None, texts[0], "en"), (None, texts[0], "de")]  # repeated rows and missing ids
    labels = {i: (rnd.randrange(2), rnd.randrange(2)) for i in range(0, 400, 3)}
    spark.createDataFrame(docs, "doc_id long, text string, lang string").withColumn("fails", F.lit(1)).write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    rows = filter_interactions(spark, str(tmp_path)).collect()
    got = {(r["part"], r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley]
           for r in rows}
    assert len(rows) == 3 * 600 and got == _audit_plainly(docs, labels)


def test_lattice_counts_orders():
    edges = audit.lattice_edges(4)
    assert len(edges) == 4 * 8
    for state, i, orders in edges:
        before = sorted(b for b in range(4) if state >> b & 1)
        assert orders == sum(sorted(p[:len(before)]) == before and p[len(before)] == i for p in permutations(range(4)))


def test_empty_corpus_has_no_audit(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert audit.order_effects(audit.failure_counts(docs, {"A": F.col("text") == ""}, copies="E"), ["A", "E"]).count() == 0


def _cluster_plainly(rows: list[tuple], k: int, rounds: int, dim: int) -> dict:
    kept = {i: [int(np.floor(1024 * float(x))) for x in v] for i, v in rows
            if v is not None and len(v) == dim and all(x is not None and np.isfinite(x) for x in v)}
    chosen = sorted(kept, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]
    centroids = [kept[i] for i in chosen]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        home = {i: nearest(v)[1] for i, v in kept.items()}
        for n in range(len(centroids)):
            own = [kept[i] for i in kept if home[i] == n]
            if own:
                centroids[n] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    found = {i: nearest(v) for i, v in kept.items()}
    sums = [sum(d for d, n in found.values() if n == c) for c in range(k)]
    return {i: (n, d, sums[n], sum(sums), hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest())
            for i, (d, n) in found.items()}


@pytest.mark.parametrize("step", [1.0, 0.001])
def test_clusters_equal_plain_rounds(spark, step):
    rnd = random.Random(3)
    rows = [(i, [rnd.randrange(-3, 4) * step for _ in range(4)]) for i in range(500)]  # coarse, so that many distances tie
    rows += [(500, None), (501, [1.0]), (502, [1.0, None, 0.0, 0.0]), (503, [float("nan")] * 4), (504, [float("inf")] * 4)]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, cluster int")
    first = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    float32 = [(i, v and [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    got = {r.id: tuple(r)[1:] for r in cluster_vectors(table, first, k=8, rounds=4, dim=4).collect()}
    assert got == _cluster_plainly(float32, 8, 4, 4)
    assert len(cluster_vectors(table.where("vec_id < 3"), first, dim=4).collect()) == 3
    assert cluster_vectors(table.limit(0), first, dim=4).count() == 0


def test_clusters_of_stored_vectors(spark, sf001):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    assert {r.vec_id: tuple(r)[1:] for r in vector_clusters(spark, sf001).collect()} == _cluster_plainly(rows, 8, 10, 64)


def test_tree_search_equals_comparing_all():
    random = np.random.default_rng(4)
    for k, spread in [(1, 5), (2, 5), (40, 3), (200, 1_000)]:
        centroids, vectors = random.integers(-spread, spread, (k, 3)), random.integers(-spread, spread, (300, 3))
        label, squared = nearest_centroids(vectors, centroids, build_tree(centroids))
        all_ = ((vectors[:, None] - centroids) ** 2).sum(2)
        assert (label == all_.argmin(1)).all() and (squared == all_.min(1)).all()
