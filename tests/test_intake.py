"""Damaged CSV exports: every record is loaded whole or kept unchanged."""

from __future__ import annotations

import csv
import io

from lectern.plans.intake import load_export
from lectern.sources import records, store

# Made up for the test, as is the damage below.
VALUES = ['plain', 'a,b', 'say "hi"', 'two\nlines', '\n', '"', ' spaced ', 'win\r\ndows', '",\n"', 'é😀', '', 'x' * 300]


def _export(path, rows: list[str]) -> None:
    path.write_bytes(("\n".join(["id,one,two", *rows]) + "\n").encode())


def _record(*values: str) -> str:
    return ",".join('"' + v.replace('"', '""') + '"' if v else "" for v in values)


def test_every_record_is_loaded_or_rejected(spark, tmp_path):
    whole = [(str(i), a, b) for i, (a, b) in enumerate((a, b) for a in VALUES for b in VALUES)]
    broken = [_record("short", "one\nfield"), _record("long", "a", "b", 'c"\n"'), "", _record("short", "one\nfield")]
    rows = [_record(*w) for w in whole]
    for place, record in zip([0, 40, 90, len(rows)], broken, strict=True):
        rows.insert(place, record)
    _export(tmp_path / "export.csv", rows)
    kept = {"spark.sql.files.maxPartitionBytes": "1kb", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in kept}
    try:
        for name, value in kept.items():  # many blocks, some of which begin inside a value
            spark.conf.set(name, value)
        got = load_export(spark, str(tmp_path / "export.csv"), str(tmp_path / "table")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(r.rejected for r in got if r.fields is None) == sorted(broken)
    expected = sorted(repr([v or None for v in w]) for w in whole)
    assert sorted(repr(r.fields) for r in got if r.fields is not None) == expected
    read = [r for r in csv.reader(io.StringIO("\n".join(rows), newline="")) if len(r) == 3]
    assert expected == sorted(repr([v or None for v in r]) for r in read)
    assert store.read_published(spark, str(tmp_path / "table")).columns == ["id", "one", "two"]


def test_values_span_blocks_of_few_lines(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(records, "BLOCK_LINES", 4)
    rows = [(str(i), "\n".join("line" * (i % 3) for _ in range(i % 11)), "end") for i in range(60)]
    _export(tmp_path / "export.csv", [_record(*r) for r in rows])
    got = load_export(spark, str(tmp_path / "export.csv"), str(tmp_path / "table")).collect()
    assert sorted(repr(r.fields) for r in got) == sorted(repr([v or None for v in r]) for r in rows)


def test_long_values_and_open_quotes(spark, tmp_path):
    long = 'a"b' * 200_000
    _export(tmp_path / "export.csv", [_record("1", long, "x"), '"2","open,x'])
    got = load_export(spark, str(tmp_path / "export.csv"), str(tmp_path / "table")).collect()
    assert [r.fields for r in got if r.fields] == [["1", long, "x"]]
    assert [r.rejected for r in got if not r.fields] == ['"2","open,x']


def test_header_only(spark, tmp_path):
    _export(tmp_path / "export.csv", [])
    assert load_export(spark, str(tmp_path / "export.csv"), str(tmp_path / "table")).count() == 0
