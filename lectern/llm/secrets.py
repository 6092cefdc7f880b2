"""Secret scanning by assignment-aware lexing.

Two kinds of evidence are combined. Fixed patterns find keys and tokens by
their form. A lexer reads source code and configuration as assignments of
literals to names, follows constants to the names they are assigned to, and
scores each literal by how sensitive those names are and how random the
literal looks, which finds secrets of any form. What is quoted and assigned to
a password or the like need not look random: short words and phrases count.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.spans import SPANS

KINDS = ["assign", "access", "hex", "literal"]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

#: ``name = literal``, ``"name": "literal"``, ``name: literal``, ``name := literal``, ``name => literal``.
PAIR = re.compile(r"""(?<![\w.$-])["']?([A-Za-z_][\w.-]*+)["']?[\x20\t]*+(?::=|=>|[:=])[\x20\t]*+"""
                  r"""(?:"([^"\n]++)"|'([^'\n]++)'|\$?\{?([^\s"'`,;{}()\[\]]++))""")
#: How sensitive the parts of a name are.
SENSITIVE = {"password": 3, "passwd": 3, "pwd": 3, "passphrase": 3, "secret": 3, "credential": 3, "credentials": 3,
             "apikey": 3, "token": 2, "key": 1, "auth": 1, "private": 1, "access": 1, "api": 1}
#: Texts that may hold each kind of evidence, told by one fast pass over a whole batch.
HINTS = {"form": r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|AKIA|[0-9a-f]{16}",
         "names": r"(?i)(" + "|".join(SENSITIVE) + r")[\w.-]*[\"']?[ \t]*[:=]"}
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
#: Least name score to report a literal, and the bits it needs unless it is quoted and has a strong name.
LEAST_NAME, STRONG_NAME, LEAST_BITS = 2, 3, 28.0
#: Quoted literals that stand for a secret given elsewhere.
PLACEHOLDER = re.compile(
    r"""\s*(?:[*.\u2022_-]+|x{3,}|<[\w\s.-]*>|\$?\{+[\w\s.:-]*\}+|\$\([\w\s./-]*\)|\$[A-Z_][A-Z0-9_]*|%s|%\(\w+\)s"""
    r"""|(?i:none|null|nil|undefined|true|false|todo|redacted|placeholder|change[ _-]?me|your[ _-][a-z _-]*))?\s*""")


def name_score(name: str) -> int:
    return sum(SENSITIVE.get(part.lower(), 0) for part in NAME_PART.findall(name))


def literal_bits(text: str) -> float:
    """Information in ``text`` by the frequencies of its own characters; none for phrases and plain words."""
    if re.search(r"\s", text) or text.isalpha():
        return 0.0
    counts = Counter(text).values()
    return -sum(n * math.log2(n / len(text)) for n in counts)


def assigned_literals(text: str) -> Iterator[tuple[int, int]]:
    """Where the literals stand that reach a sensitive name, directly or through constants."""
    constants: dict[str, tuple[tuple[int, int], bool]] = {}
    for m in PAIR.finditer(text):
        which = m.lastindex
        place, quoted, value = m.span(which), which < 4, m.group(which)
        if not quoted and value in constants:
            place, quoted = constants[value]
        constants[m.group(1)] = place, quoted
        score, literal = name_score(m.group(1)), text[slice(*place)]
        if score >= STRONG_NAME and quoted:
            secret = not PLACEHOLDER.fullmatch(literal)
        else:
            secret = score >= LEAST_NAME and literal_bits(literal) >= LEAST_BITS
        if secret:
            yield place


def find_secrets(text: str, assignments: bool = True) -> list[tuple[int, int, str, int]]:
    """Spans ``start, rank, kind, end`` of all secrets in ``text``, by form and by assignment."""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, "access", m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, "hex", m.end()) for m in HEX.finditer(text)]
    if assignments:
        known = list(found)
        found += [(a, 3, "literal", b) for a, b in sorted(set(assigned_literals(text)))
                  if not any(s < b and a < e for s, _, _, e in known)]
    return sorted(found)


def secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, spans``: the secrets in each text (see :mod:`lectern.llm.spans`), one row per row of ``docs``.

    Kinds are :data:`KINDS`: the three fixed patterns, and literals found by
    their assignment where no pattern reports them. A null text counts as
    empty. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).fill_null("")
            form, names = (pc.match_substring_regex(texts, hint).to_pylist() for hint in HINTS.values())
            spans = [[dict(zip(("start", "rank", "kind", "end"), s, strict=True)) for s in find_secrets(text.as_py(), named)]
                     if formed or named else [] for text, formed, named in zip(texts, form, names, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind_of_spans)], ["id", "spans"])

    kind_of_spans = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, spans {SPANS}")
