"""Near duplicates: an exact similarity join of documents' shingle sets.

Two documents link when the Jaccard similarity of their sets of word shingles
reaches a threshold. The join finds every link without comparing all pairs:

1. Each set is cut into parts by hash value. Sets that may link differ in so
   few shingles that several parts must be the same in both, so documents that
   share fewer parts with others are never compared. Documents connected by
   equal parts form a candidate group. Nearly all parts occur once. A first
   pass sends only 32 bits of each to find those that occur again, and a
   bitmap of these spares the others and their documents any further way.
2. Each candidate group is searched with a signature tree. A node holds the
   OR of its documents' shingle bitmaps and their range of sizes; two trees
   are descended together and a pair of nodes is dropped as soon as its
   largest possible overlap is too small for a link. Pairs that reach the
   leaves are compared exactly.

Only the links that join documents not yet connected are kept, so a group of
copies of any size gives as many links as documents. Groups too large for one
task are cut into blocks; see :func:`_tasks`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.llm.words import SPACED, hash_words, mix, slices
from lectern.operators.graph import connected_components
from lectern.operators.joins import lookup_join
from lectern.session import shuffle_partitions

#: Sizes of sets whose parts are cut alike lie within this factor.
BAND = 1.25
#: Shingles and documents of a candidate group that one task compares.
BLOCK_SHINGLES, BLOCK_DOCS = 2_000_000, 4_000
#: Copies of one text beyond which their rows are spread over tasks.
MIN_SPLIT = 1_000
#: Children of a tree node.
FANOUT = 8
#: Shingles of the documents whose parts one task compares when it looks for repeated ones.
PART_SHINGLES = 5_000_000
#: Bits of a bitmap per document, and the most it may have (32 MB), beyond which it only spares less.
BITS_PER_DOC, MAX_BITS = 64, 1 << 28


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, shingles, bounds)`` for stretches of ``texts``: sorted distinct hashes of the
    ``width``-word shingles; a shorter text has its whole word sequence as one shingle."""
    weights = [np.uint64((2 * k + 1) * 0xD6E8FEB86659FD93 & (1 << 64) - 1) for k in range(width)]
    for at, part in slices(texts):
        words, bounds = hash_words(part, SPACED)
        counts = np.diff(bounds)
        total = np.zeros(len(words), np.uint64)
        for k, w in enumerate(weights):
            total[:len(words) - k] += words[k:] * w
        last = np.repeat(bounds[1:] - width, counts)
        for i in np.flatnonzero((counts > 0) & (counts < width)):
            start = bounds[i]
            total[start] = (words[start:bounds[i + 1]] * np.array(weights[:counts[i]])).sum() + np.uint64(counts[i])
            last[start] = start
        keep = np.arange(len(words)) <= last
        shingles = mix(total[keep])
        ends = np.concatenate([[0], np.cumsum(keep)])[bounds]
        for i in range(len(part)):
            shingles[ends[i]:ends[i + 1]].sort()
        new = np.ones(len(shingles), bool)
        new[1:] = shingles[1:] != shingles[:-1]
        new[ends[:-1][np.diff(ends) > 0]] = True
        yield at, shingles[new], np.concatenate([[0], np.cumsum(new)])[ends]


@cache
def parts_of_band(band: int, similarity: float) -> tuple[int, int]:
    """``parts, spare`` for sets that meet in a size band: into how many parts they are cut, and how
    many of those are equal at least in two sets that link.

    There are enough spare parts that hardly any set leaves that many empty, so
    linked sets have a filled part in common. Sets too small for that give ``0, 0``.
    """
    low, top = BAND ** band, math.ceil(BAND ** (band + 1) + 1e-9)
    differ = math.floor((top + top / similarity) * (1 - similarity) / (1 + similarity) + 1e-9)
    for spare in range(3, differ // 2 + 1):
        parts = differ + spare
        empty = math.exp(-low / parts)
        spread = math.sqrt(parts * (empty - (1 + low / parts) * empty ** 2))
        if spare > parts * empty + 4 * spread:
            return parts, spare
    return 0, 0


def equal_parts(sets: np.ndarray, bounds: np.ndarray, similarity: float) -> tuple[np.ndarray, ...]:
    """``owners, keys, bands, needs``: hashed parts of each set such that two sets that link share
    at least as many keys of one band as each of them needs there.

    Sets of sizes a <= b link only if they differ in at most ``d = (a + b) *
    (1 - s) / (1 + s)`` shingles. Cut into ``d + k`` parts by hash value, at
    least ``k`` parts are then equal. Empty parts give no key, because
    unrelated sets share them, unless a set has ``k`` of them or more; with
    ``e`` empty parts, ``k - e`` of the equal ones are filled. Small
    sets give their smallest shingles instead: two sets that link share one of
    the ``n - s * n + 1`` smallest of each.
    """
    sizes = np.diff(bounds)
    filled = np.flatnonzero(sizes)
    low = np.floor(np.log(np.maximum(sizes, 1)) / np.log(BAND)).astype(np.int64)
    # A set meets larger ones in its own band, and smaller ones in the bands that their sizes fall in.
    least = np.floor(np.log(np.maximum(sizes * similarity * (1 - 1e-9), 1)) / np.log(BAND)).astype(np.int64)
    owners, keys, bands, needs = [], [], [], []
    for back in range(int((low - least).max(initial=0)) + 1):
        mine = filled[(low - back >= least)[filled]]
        band = low[mine] - back
        cuts = np.array([parts_of_band(int(i), similarity) for i in range(int(band.max(initial=0)) + 1)])[band]
        small = mine[cuts[:, 0] == 0]
        if len(small):
            n = sizes[small]
            n = n - np.ceil(n * similarity - 1e-9).astype(np.int64) + 1
            rows = np.repeat(bounds[small] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
            owners.append(np.repeat(small, n))
            bands.append(np.repeat(band[cuts[:, 0] == 0], n))
            keys.append(mix(sets[rows] + mix(bands[-1].astype(np.uint64))))
            needs.append(np.ones(len(rows), np.int64))
        mine, band, cuts = mine[cuts[:, 0] > 0], band[cuts[:, 0] > 0], cuts[cuts[:, 0] > 0]
        if not len(mine):
            continue
        parts, spare = cuts.T
        n = sizes[mine]
        rows = np.repeat(bounds[mine] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
        owner, cut = np.repeat(np.arange(len(mine)), n), np.repeat(parts, n).astype(np.uint64)
        part = ((sets[rows] >> np.uint64(32)) * cut) >> np.uint64(32)
        heads = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])]))
        content = np.add.reduceat(mix(sets[rows]), heads)
        owner, part = owner[heads], part[heads]
        gaps = parts - np.bincount(owner, minlength=len(mine))
        for i in np.flatnonzero(gaps >= spare):
            missing = np.setdiff1d(np.arange(parts[i], dtype=np.uint64), part[owner == i])
            owner = np.concatenate([owner, np.full(len(missing), i)])
            part, content = np.concatenate([part, missing]), np.concatenate([content, np.zeros(len(missing), np.uint64)])
        where = band[owner].astype(np.uint64) * np.uint64(1 << 32) + part
        owners.append(mine[owner])
        keys.append(mix(content + mix(where)))
        bands.append(band[owner])
        needs.append(np.maximum(spare - gaps, 1)[owner])
    if not owners:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(c) for c in (owners, keys, bands, needs))


def _fingerprints(sets: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sets that are not empty, and two independent 64-bit fingerprints of each."""
    full = np.flatnonzero(np.diff(bounds))
    if not len(full):
        return full, np.zeros((2, 0), np.uint64)
    return full, np.stack([mix(np.add.reduceat(mix(sets), bounds[full])),
                           mix(np.bitwise_xor.reduceat(mix(sets + np.uint64(99)), bounds[full]))])


def _profiles(width: int):
    """Batches of ``id, text`` to ``id, size, set_a, set_b``: the size and fingerprints of each set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, marks = np.zeros(batch.num_rows, np.int64), np.zeros((2, batch.num_rows), np.uint64)
            for at, sets, bounds in shingle_sets(batch.column(1), width):
                sizes[at:at + len(bounds) - 1] = np.diff(bounds)
                full, prints = _fingerprints(sets, bounds)
                marks[:, full + at] = prints
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(marks[0].view(np.int64)), pa.array(marks[1].view(np.int64))],
                names=["id", "size", "set_a", "set_b"])
    return run


def _batch_parts(texts: pa.Array, width: int, similarity: float) -> tuple[np.ndarray, ...]:
    """:func:`equal_parts` of a batch of texts, only for the first one of those with equal sets."""
    found, marks = [equal_parts(np.empty(0, np.uint64), np.zeros(1, np.int64), similarity)], np.zeros(len(texts), np.uint64)
    for at, sets, bounds in shingle_sets(texts, width):
        full, prints = _fingerprints(sets, bounds)
        marks[full + at] = prints[0] ^ mix(prints[1])
        owner, *rest = equal_parts(sets, bounds, similarity)
        found.append((owner + at, *rest))
    owners, *rest = (np.concatenate(c) for c in zip(*found, strict=True))
    _, first, copy = np.unique(marks, return_index=True, return_inverse=True)
    lead = first[copy[owners]] == owners
    return owners[lead], *(c[lead] for c in rest)


def _short_parts(width: int, similarity: float, groups: int):
    """Batches of ``id, text`` to ``group, parts``: the upper halves of the parts' keys, dealt over
    ``groups`` by the lower ones. A part comes twice if several sets of the batch have it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.sort(_batch_parts(batch.column(1), width, similarity)[1])
            keys = keys[np.concatenate([np.ones(min(len(keys), 2), bool), keys[2:] != keys[:-2]])]
            group = ((keys & np.uint64(0xFFFFFFFF)) % np.uint64(groups)).astype(np.int64)
            ends = np.concatenate([[0], np.cumsum(np.bincount(group, minlength=groups))]).astype(np.int32) * 4
            short = (keys >> np.uint64(32)).astype(np.uint32)[np.argsort(group, kind="stable")]
            parts = pa.Array.from_buffers(pa.binary(), groups, [None, pa.py_buffer(ends), pa.py_buffer(short)])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(groups, dtype=np.int32)), parts], names=["group", "parts"])
    return run


def _repeated(table: pa.Table) -> pa.Table:
    """``group, parts`` of one group to ``hash``: the parts that occur more than once."""
    parts = np.sort(np.frombuffer(b"".join(table.column("parts").to_pylist()), np.uint32))
    return pa.table({"hash": np.unique(parts[1:][parts[1:] == parts[:-1]]).astype(np.int64)})


def _bitmap(hashes: DataFrame, bits: int) -> Broadcast:
    """A bitmap of ``bits`` bits, a power of two, with one set for each ``hash``."""
    at = F.col("hash").bitwiseAND(F.lit(bits - 1)) + 1
    # Positions travel, not the half-filled bitmaps of every task.
    places = hashes.select(F.bitmap_bucket_number(at).alias("n"), F.bitmap_bit_position(at).alias("bit")).repartition("n")
    pieces = places.groupBy("n").agg(F.bitmap_construct_agg("bit")).collect()
    bitmap = np.zeros((-(-bits // 32_768), 4_096), np.uint8)
    for n, piece in pieces:
        bitmap[n - 1] = np.frombuffer(piece, np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(bitmap.reshape(-1))


def _marked(bitmap: np.ndarray, bits: int, hashes: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` have their bit set in a :func:`_bitmap`."""
    at = hashes.astype(np.int64) & (bits - 1)
    return (bitmap[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def _parts(width: int, similarity: float, repeated: Broadcast, bits: int):
    """Batches of ``id, text`` to ``id, part``: documents whose sets may link are connected by equal parts.

    Only sets with enough ``repeated`` parts for a link report these. Within a
    batch only the first document of a part reports it. Each other one is tied
    to that document by a part of their own, however many they share, so
    copies combine before the shuffle and a common part stays rare in it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            owners, keys, bands, needs = _batch_parts(batch.column(1), width, similarity)
            again = _marked(repeated.value, bits, keys >> np.uint64(32))
            _, view = np.unique(owners << 16 | bands, return_inverse=True)
            again &= np.bincount(view, again)[view] >= needs
            owners, keys = owners[again], keys[again]
            _, first, same = np.unique(keys, return_index=True, return_inverse=True)
            reports = first[same] == np.arange(len(keys))
            others, firsts = owners[~reports], owners[first[same]][~reports]
            _, one = np.unique(np.stack([others, firsts]), axis=1, return_index=True)
            tie = mix(keys[~reports][one] + mix(others[one].astype(np.uint64)))
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(np.concatenate([owners[reports], others[one], firsts[one]]))),
                 pa.array(np.concatenate([keys[reports], tie, tie]).view(np.int64))], names=["id", "part"])
    return run


def _likely(chosen: Broadcast, bits: int):
    """Batches of ``id, text, hash`` to those whose ``hash`` is marked in a :func:`_bitmap`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_marked(chosen.value, bits, batch.column(2).to_numpy()))).select([0, 1])
    return run


class _Forest:
    """Which documents are connected so far (union-find with all labels kept flat)."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def join(self, a: int, b: int) -> None:
        self.label[self.label == self.label[b]] = self.label[a]


def tree_links(sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Links that connect all sets connected by similarities of at least ``similarity``.

    Builds a signature tree over ``sets`` (sorted distinct hashes) and joins it
    with itself.
    """
    sizes = np.array([len(s) for s in sets])
    # Sets of like size lie together, so nodes have narrow ranges; similar sets mostly share their smallest hash.
    order = np.lexsort([sizes, [s[0] for s in sets], np.floor(np.log(np.maximum(sizes, 1)) / np.log(BAND))])
    width = 1 << int(np.clip(np.ceil(np.log2(32 * np.median(sizes))), 9, 16))
    bitmaps = np.zeros((len(sets), width), bool)
    for row, i in enumerate(order):
        bitmaps[row, (sets[i] & np.uint64(width - 1)).astype(np.int64)] = True
    bits = np.packbits(bitmaps, axis=1).view(np.uint64)
    sizes = sizes[order]
    levels = [(bits, sizes, sizes, sizes - np.bitwise_count(bits).sum(1, dtype=np.int64))]
    while len(levels[-1][0]) > 1:
        bits, low, high, hidden = levels[-1]
        heads = np.arange(0, len(low), FANOUT)
        levels.append((np.bitwise_or.reduceat(bits, heads), np.minimum.reduceat(low, heads),
                       np.maximum.reduceat(high, heads), np.maximum.reduceat(hidden, heads)))
    share = similarity / (1 + similarity)
    head = width // 64 // 4
    rest = [np.bitwise_count(level[0][:, head:]).sum(1, dtype=np.int64) for level in levels]

    def overlap(bits: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        most, step = np.empty(len(a), np.int64), max(1, (1 << 18) // bits.shape[1])
        for i in range(0, len(a), step):
            most[i:i + step] = np.bitwise_count(bits[a[i:i + step]] & bits[b[i:i + step]]).sum(1, dtype=np.int64)
        return most

    def possible(level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        bits, low, high, hidden = levels[level]
        need = share * (low[a] + low[b]) - 1e-6
        fits = (np.minimum(high[a], high[b]) >= need) & (high[a] >= similarity * low[b] - 1e-6) & (
            high[b] >= similarity * low[a] - 1e-6)
        # Shingles that share a bit with another one of their own set are not seen in its bitmap.
        need = need - np.minimum(hidden[a], hidden[b])
        # Most pairs fail on the first quarter of their bitmaps, even if all the rest were shared.
        kept = np.flatnonzero(fits)
        kept = kept[overlap(bits[:, :head], a[kept], b[kept]) + np.minimum(rest[level][a[kept]], rest[level][b[kept]]) >= need[kept]]
        kept = kept[overlap(bits, a[kept], b[kept]) >= need[kept]]
        fits = np.zeros(len(a), bool)
        fits[kept] = True
        return fits

    forest, links = _Forest(len(sets)), []

    def compare(a: np.ndarray, b: np.ndarray) -> None:
        for x, y in zip(a.tolist(), b.tolist(), strict=True):
            if forest.label[x] != forest.label[y]:
                one, two = sets[order[x]], sets[order[y]]
                shared = len(np.intersect1d(one, two, assume_unique=True))
                if shared >= similarity * (len(one) + len(two) - shared) - 1e-9:
                    forest.join(x, y)
                    links.append((int(order[x]), int(order[y])))

    def descend(level: int, a: np.ndarray, b: np.ndarray) -> None:
        """Compare what lies below the node pairs ``a, b`` of ``level``, some thousand pairs at a time."""
        for i in range(0, len(a), 512):
            x, y = a[i:i + 512], b[i:i + 512]
            if not level:
                open_ = forest.label[x] != forest.label[y]
                x, y = x[open_], y[open_]
                kept = possible(0, x, y)
                compare(x[kept], y[kept])
                continue
            heads = np.arange(0, len(sets), FANOUT ** level)
            lowest, highest = np.minimum.reduceat(forest.label, heads), np.maximum.reduceat(forest.label, heads)
            done = (lowest[x] == highest[x]) & (lowest[y] == highest[y]) & (lowest[x] == lowest[y])
            x, y = x[~done], y[~done]
            kept = possible(level, x, y)
            x, y, below = x[kept], y[kept], len(levels[level - 1][0])
            child = np.arange(FANOUT)
            down = np.repeat(x * FANOUT, FANOUT ** 2) + np.tile(np.repeat(child, FANOUT), len(x))
            right = np.repeat(y * FANOUT, FANOUT ** 2) + np.tile(child, FANOUT * len(x))
            real = (down < below) & (right < below) & ((down < right) | ((down == right) & (level > 1)))
            descend(level - 1, down[real], right[real])

    descend(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))
    return links


def _links(width: int, similarity: float):
    """``group..., id, text`` of one task to ``src, dst``: links between its documents."""
    def run(table: pa.Table) -> pa.Table:
        ids, sets = table.column("id"), []
        for _, shingles, bounds in shingle_sets(table.column("text").cast(pa.large_string()).combine_chunks(), width):
            sets += [shingles[i:j] for i, j in zip(bounds, bounds[1:], strict=False)]
        links = tree_links(sets, similarity) if len(sets) > 1 else []
        a, b = (pa.array([p[k] for p in links], pa.int64()) for k in (0, 1))
        return pa.table({"src": ids.take(a), "dst": ids.take(b)})
    return run


def _blocks() -> Column:
    """How many blocks the aggregated documents fill."""
    return F.greatest(F.ceil(F.sum("size") / BLOCK_SHINGLES), F.ceil(F.count(F.lit(1)) / BLOCK_DOCS)).cast("int")


def _tasks(members: DataFrame, similarity: float) -> DataFrame:
    """Assign ``id, group, size`` to tasks: columns ``group, band, block_a, block_b, id``.

    A group within the limits of one task stays together. A larger one is cut
    by size first, into bands that span the factor within which sets can link,
    so each set meets its own band and the next. A band that is still too large
    is dealt over blocks by id, and every pair of its blocks becomes a task: no
    pair of documents is missed and no task exceeds two blocks.
    """
    groups = members.groupBy("group").agg(_blocks().alias("all"))
    # A little wider than that factor, so that rounding cannot put a linked pair two bands apart.
    own = F.floor(F.log("size") / float(-np.log(similarity * 0.999))).cast("int")
    near = F.when(F.col("all") > 1, F.array(own - 1, own)).otherwise(F.array(F.lit(0)))
    banded = lookup_join(members, groups, ["group"], "inner", min_rows=BLOCK_DOCS).withColumn(
        "band", F.explode(near)).drop("all").checkpoint()
    blocks = banded.groupBy("group", "band").agg(_blocks().alias("blocks"))
    mine = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    return (lookup_join(banded, blocks, ["group", "band"], "inner", min_rows=BLOCK_DOCS)
            .withColumn("mine", mine).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            # A block is compared with itself wherever it meets another one.
            .where((F.col("mine") != F.col("other")) | (F.col("blocks") == 1))
            .select("group", "band", F.least("mine", "other").alias("block_a"),
                    F.greatest("mine", "other").alias("block_b"), "id"))


def similar_documents(docs: DataFrame, similarity: float = 0.8, width: int = 5,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_shingles, component_id``, one row per row of ``docs``.

    Documents link when the Jaccard similarity of their sets of ``width``-word
    shingles is at least ``similarity`` (words: runs of anything but ASCII
    white space, A-Z folded). ``component_id`` is the smallest id reachable by
    links, the document's own included. A text with fewer words has its whole
    sequence as one shingle; a null text or one without words has none and
    links with nothing. Rows without an id link with nothing and have no
    component; a row repeated with its id and text is one document. Other
    columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    known = texts.mapInArrow(_profiles(width), f"id {kind}, size long, set_a long, set_b long").checkpoint()
    full = known.where((F.col("size") > 0) & F.col("id").isNotNull())
    equal = full.groupBy("set_a", "set_b", "size").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    copies = lookup_join(full.select("id", "set_a", "set_b", "size"), equal.where(F.col("n") > 1).drop("n"),
                         ["set_a", "set_b", "size"], "inner", min_rows=MIN_SPLIT).where(
        F.col("id") != F.col("first")).select("id", "first").distinct().checkpoint()
    # Shingles are computed anew in each step, because stored parts would take as much space as the texts.
    named = texts.where(F.col("id").isNotNull())
    rows, shingles = full.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    bits = min(1 << max(BITS_PER_DOC * rows, 1 << 16).bit_length(), MAX_BITS)
    groups = max(shuffle_partitions(docs.sparkSession), shingles // PART_SHINGLES)
    repeated = named.mapInArrow(_short_parts(width, similarity, groups), "group int, parts binary").where(
        F.length("parts") > 0).groupBy("group").applyInArrow(_repeated, "hash long")
    parts = named.mapInArrow(_parts(width, similarity, _bitmap(repeated, bits), bits), f"id {kind}, part long")
    # Each holder of a part is tied to the one before it, which connects them all.
    near = parts.select(F.col("id").alias("src"), F.lag("id").over(Window.partitionBy("part").orderBy("id")).alias("dst")).where(
        F.col("dst").isNotNull()).distinct()
    for end in ("src", "dst"):
        near = (near.join(copies.withColumnsRenamed({"id": end, "first": "_first"}), end, "left")
                .withColumn(end, F.coalesce("_first", end)).drop("_first"))
    near = near.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    nodes = near.select(F.col("src").alias("id")).union(near.select("dst")).distinct()
    groups = connected_components(nodes, near).withColumnRenamed("component", "group")
    members = groups.join(full.select("id", "size").distinct(), "id").checkpoint()
    # Texts travel instead of their shingles, which take three times the space, and hardly any that no task needs.
    digest = F.xxhash64("id").alias("hash")
    needed = named.select("id", "text", digest).mapInArrow(
        _likely(_bitmap(members.select(digest), bits), bits), f"id {kind}, text string")
    tasks = _tasks(members, similarity).join(needed, "id").select("group", "band", "block_a", "block_b", "id", "text")
    links = tasks.groupBy("group", "band", "block_a", "block_b").applyInArrow(
        _links(width, similarity), f"src {kind}, dst {kind}")
    linked = connected_components(members.select("id"), links)
    kept = known.select("id", F.col("size").alias("n_shingles"))
    kept = kept.join(copies, "id", "left").withColumn("_rep", F.coalesce("first", "id"))
    return (lookup_join(kept, linked.withColumnRenamed("id", "_rep"), ["_rep"], min_rows=MIN_SPLIT)
            .select("id", "n_shingles", F.coalesce("component", "_rep").alias("component_id")))
