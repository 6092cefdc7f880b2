"""Personal data: fixed patterns, and terms that give a protected person away.

Patterns find e-mail addresses, IP addresses, card and phone numbers. Removing
these is not enough if other words of the text identify the same person. Over
the whole corpus, the co-occurrence of a term with a protected value tells how
much the term reveals: the information ``log2(P(value | term) / P(value))``
that seeing it gives. A term that nearly always comes with one value, in
several different contexts, discloses it and is reported for removal too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.llm.spans import SPANS

#: Lookbehinds keep a search from starting again inside a run that already failed, and possessive
#: quantifiers from backing into it, so that very long runs take linear time. ``\G`` is the end of the
#: previous match. Card numbers have twelve digits or more.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
#: Characters without which a text cannot hold a match.
HINTS = {"email": "@", "phone": "+"}
IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

#: Words on each side that make up a context, and characters searched for those around a protected value.
CONTEXT_WORDS, CONTEXT_CHARS = 5, 120
TERM = r"[\p{L}\p{N}]{3,}+"
#: Texts are cut into pieces of this length to look up contexts; matches are placed in blocks of this many.
PIECE_CHARS, BLOCK = 1024, 256
PIECE = rf"(?s).{{1,{PIECE_CHARS}}}"
#: A term discloses a value if at least this share of its documents hold the value, in this many
#: different contexts, and if it gives this much information on the value, in bits.
LEAST_SHARE, LEAST_CONTEXTS, LEAST_BITS = 0.8, 3, 4.0


def _luhn(digits: Column) -> Column:
    """Whether the digits, every second one from the right doubled, sum to a multiple of ten."""
    def added(total: Column, place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 1, digit).otherwise(doubled)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), added) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, r"[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits) <= 19, _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def located(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` as an array of ``start, value``, in code points from the start.

    The stretches between matches give their places. Their lengths are summed
    in blocks, so that texts with very many matches take little more time for each.
    """
    kind = "array<struct<start:int,value:string>>"
    pairs = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1),
                       lambda value, gap: F.struct(value.alias("value"), F.length(gap).alias("gap")))

    def after(at: Column, pair: Column) -> Column:
        return at + pair.gap + F.coalesce(F.length(pair.value), F.lit(0))

    def step(state: Column, pair: Column) -> Column:
        match = F.when(pair.value.isNotNull(), F.array(F.struct((state.at + pair.gap).alias("start"), pair.value.alias("value"))))
        return F.struct(after(state.at, pair).alias("at"),
                        F.concat(state.found, F.coalesce(match, F.array()).cast(kind)).alias("found"))

    def block(state: Column, number: Column) -> Column:
        return F.concat(state, F.array(F.element_at(state, -1) + number))

    def placed(blocks: Column) -> Column:
        lengths = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), after))
        starts = F.aggregate(lengths, F.array(F.lit(0)), block)
        return F.flatten(F.zip_with(blocks, F.slice(starts, 1, F.size(blocks)), lambda b, start: F.aggregate(
            b, F.struct(start.alias("at"), F.array().cast(kind).alias("found")), step, lambda state: state.found)))

    blocks = once(pairs, lambda p: F.transform(
        F.sequence(F.lit(1), F.size(p), F.lit(BLOCK)), lambda first: F.slice(p, first, F.lit(BLOCK))))
    return once(blocks, placed)


def _matches(text: Column, kind: str) -> Column:
    """Valid matches of one kind as ``start, rank, kind, end, value``."""
    none = F.array().cast("array<struct<start:int,value:string>>")
    found = located(text, PATTERNS[kind])
    found = F.when(text.contains(HINTS[kind]), found).otherwise(none) if kind in HINTS else found
    return F.transform(F.filter(found, lambda m: _valid(kind, m.value)), lambda m: F.struct(
        m.start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"),
        (m.start + F.length(m.value)).alias("end"), m.value.alias("value")))


def _cut(pieces: Column, start: Column, length: Column) -> Column:
    """Up to :data:`CONTEXT_CHARS` characters of a text, given in ``pieces``, without reading it from its start."""
    piece = F.floor(start / PIECE_CHARS).cast("int")
    both = F.concat(F.coalesce(F.get(pieces, piece), F.lit("")), F.coalesce(F.get(pieces, piece + 1), F.lit("")))
    return F.substring(both, start % PIECE_CHARS + 1, length)


def _context(pieces: Column, match: Column) -> Column:
    """The terms around a match as ``value, term, context, start, end``, with hashes for all words."""
    first = F.greatest(match.start - CONTEXT_CHARS, F.lit(0))
    left = located(_cut(pieces, first, match.start - first), TERM)
    right = located(_cut(pieces, match.end, F.lit(CONTEXT_CHARS)), TERM)
    # A term at the outer edge may be cut off.
    left = F.filter(left, lambda t: (t.start > 0) | (first == 0))
    right = F.filter(right, lambda t: t.start + F.length(t.value) < CONTEXT_CHARS)
    near = F.concat(
        F.transform(F.slice(F.reverse(left), 1, CONTEXT_WORDS), lambda t: F.struct((first + t.start).alias("start"), t.value.alias("value"))),
        F.transform(F.slice(right, 1, CONTEXT_WORDS), lambda t: F.struct((match.end + t.start).alias("start"), t.value.alias("value"))))

    def described(terms: Column) -> Column:
        return once(F.xxhash64(F.concat_ws(" ", F.transform(terms, lambda t: t.value))), lambda around: F.transform(terms, lambda t: F.struct(
            F.xxhash64(F.lower(match.value)).alias("value"), F.xxhash64(F.lower(t.value)).alias("term"),
            around.alias("context"), t.start.alias("start"), (t.start + F.length(t.value)).alias("end"))))

    return once(near, described)


def _words(text: Column) -> Column:
    """The terms of a text in order as ``term, gap, length``: hash, characters since the term before, and own ones."""
    words = F.zip_with(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), F.split(text, TERM, -1), lambda word, gap: F.struct(
        F.xxhash64(F.lower(word)).alias("term"), F.length(gap).alias("gap"), F.length(word).alias("length")))
    return F.filter(words, lambda w: w.length.isNotNull())


def _placed(found: DataFrame) -> DataFrame:
    """``row, term, start, end, context``: every term of the texts in ``found``, with a hash of the words around it."""
    order = Window.partitionBy("row").orderBy("pos")
    end = F.sum(F.col("word.gap") + F.col("word.length")).over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    around = F.collect_list("word.term").over(order.rowsBetween(-CONTEXT_WORDS, CONTEXT_WORDS))
    return found.select("row", F.posexplode("words").alias("pos", "word")).select(
        "row", "word.term", (end - F.col("word.length")).alias("start"), end.alias("end"), F.xxhash64(around).alias("context"))


def _disclosing(near: DataFrame, values: DataFrame, placed: DataFrame, texts: DataFrame) -> DataFrame:
    """``value, term`` pairs in which the term gives the value away, by counts over all ``texts``.

    The contexts that count are those of the value with the term near it, or
    one of the term in each document that holds the value.
    """
    words = texts.select(F.explode(F.array_distinct(F.transform(
        F.regexp_extract_all("text", F.lit(TERM), F.lit(0)), lambda w: F.xxhash64(F.lower(w))))).alias("term"))
    # Counted before the join: each task sends a common word once, not once per document.
    terms = words.groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    once = placed.groupBy("row", "term").agg(F.min("context").alias("context")).checkpoint()
    held = once.groupBy("term").agg(F.count(F.lit(1)).alias("n_held"))
    # Terms with too many documents that hold no value at all disclose none.
    terms = held.join(terms, "term").where(F.col("n_held") >= LEAST_SHARE * F.col("n_term")).select("term", "n_term").checkpoint()
    together = once.join(terms, "term").join(values, "row").where(F.col("n_value") >= LEAST_SHARE * F.col("n_term"))
    beside = near.groupBy("value", "term").agg(F.count_distinct("context").alias("beside"))
    pairs = together.groupBy("value", "term", "n_value", "n_term").agg(
        F.count(F.lit(1)).alias("both"), F.count_distinct("context").alias("contexts")).join(beside, ["value", "term"], "left")
    share = F.col("both") / F.col("n_term")
    bits = F.log2(share * F.lit(float(texts.count())) / F.col("n_value"))
    contexts = F.greatest("contexts", "beside")
    return pairs.where((contexts >= LEAST_CONTEXTS) & (share >= LEAST_SHARE) & (bits >= LEAST_BITS)).select("value", "term")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, spans``: the personal data in each text (see :mod:`lectern.llm.spans`), one row per row of ``docs``.

    Kinds are :data:`KINDS`: the patterns, and terms that disclose a match in
    the same text, wherever they stand in it. A null text counts as empty.
    Other columns are ignored. Intermediate files hold places and hashes, never
    the data found.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = texts.withColumn("found", F.concat(*[_matches(F.col("text"), kind) for kind in PATTERNS]))
    found = found.select(
        "id", F.monotonically_increasing_id().alias("row"),
        F.transform("found", lambda m: F.struct(m.start.alias("start"), m.rank.alias("rank"), m.kind.alias("kind"),
                                                m.end.alias("end"))).cast(SPANS).alias("spans"),
        F.array_distinct(F.transform("found", lambda m: F.xxhash64(F.lower(m.value)))).alias("values"),
        F.when(F.size("found") > 0, _words(F.col("text"))).alias("words"),
        F.when(F.size("found") > 0, once(F.regexp_extract_all("text", F.lit(PIECE), F.lit(0)), lambda pieces: F.flatten(
            F.transform("found", lambda m: _context(pieces, m))))).alias("near")).checkpoint()
    near = found.select("row", F.inline("near"))
    values = found.select("row", F.explode("values").alias("value"))
    # A value needs as many contexts, or documents, as a term that discloses it.
    seen = values.groupBy("value").agg(F.count(F.lit(1)).alias("n_value")).join(
        near.groupBy("value").agg(F.count_distinct("context").alias("contexts")), "value", "left")
    seen = seen.where(F.greatest("n_value", "contexts") >= LEAST_CONTEXTS).select("value", "n_value")
    values = values.join(seen, "value").checkpoint()
    placed = _placed(found.join(values.select("row").distinct(), "row", "left_semi")).checkpoint()
    pairs = _disclosing(near.join(seen, "value", "left_semi"), values, placed, texts)
    shown = values.join(pairs, "value").select("row", "term").distinct()
    terms = placed.join(shown, ["row", "term"]).groupBy("row").agg(F.collect_list(F.struct(
        "start", F.lit(KINDS.index("term")).alias("rank"), F.lit("term").alias("kind"), "end")).cast(SPANS).alias("terms"))
    # Words inside a match are reported with it.
    apart = F.filter("terms", lambda t: ~F.exists("spans", lambda s: (s.start < t.end) & (t.start < s.end)))
    return found.select("id", "row", "spans").join(terms, "row", "left").select(
        "id", F.concat("spans", F.coalesce(apart, F.array().cast(SPANS))).alias("spans"))


def sanitised(text: Column, spans: Column) -> Column:
    """``text`` with every span generalised to the name of its kind, such as ``[email]``."""
    def step(state: Column, span: Column) -> Column:
        kept = F.substring(text, state.at + 1, F.greatest(span.start - state.at, F.lit(0)))
        mark = F.when(span.start >= state.at, F.concat(F.lit("["), span.kind, F.lit("]"))).otherwise("")
        return F.struct(F.greatest(state.at, span.end).alias("at"), F.concat(state.out, kept, mark).alias("out"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(F.array_sort(spans), begin, step,
                       lambda state: F.concat(state.out, F.substring(text, state.at + 1, F.length(text))))
