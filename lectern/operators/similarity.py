"""Tag-set similarity between talks.

Both jobs first collapse talks with identical tag sets, so work scales with
the number of distinct sets rather than talks, and a set shared by very many
talks never becomes one huge group: each set keeps only the few smallest ids
it needs (a group limit that Spark applies before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.operators.joins import lookup_join
from lectern.operators.ordering import number_rows


def tag_sets(postings: DataFrame) -> DataFrame:
    """``id, tset, n``: each talk's distinct tags (sorted) and their number; ``postings`` holds
    distinct ``(tag, id)`` rows."""
    return postings.groupBy("id").agg(F.sort_array(F.collect_list("tag")).alias("tset")).withColumn(
        "n", F.size("tset"))


def smallest_ids(sets: DataFrame, k: int) -> DataFrame:
    """``tset, n, ids``: per distinct set, its ``k`` smallest talk ids (as text) in order."""
    w = Window.partitionBy("tset").orderBy("id")
    top = sets.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    return top.groupBy("tset", "n").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_r", "id"))), lambda x: x["id"]).alias("ids"))


def with_set_ids(distinct_sets: DataFrame) -> DataFrame:
    """Add ``sid``, a dense integer id per distinct set in the order of its smallest talk id, so
    later joins, groupings and ties use a number instead of an array or a text."""
    return number_rows(distinct_sets, order=[F.get("ids", 0)], name="sid")


def set_pairs(distinct_sets: DataFrame) -> DataFrame:
    """``a, b, shared, na, nb`` for pairs of different distinct sets (by ``sid``) sharing at
    least one tag.

    The tag-to-set inverted lists are joined on the tag; the number of shared
    tags is the number of join hits per pair (a sparse matrix product).
    """
    inv = distinct_sets.select(F.col("sid").alias("a"), F.col("n").alias("na"), F.explode("tset").alias("tag"))
    inv_b = inv.select(F.col("a").alias("b"), F.col("na").alias("nb"), "tag")
    pairs = inv.join(inv_b, "tag").where(F.col("a") != F.col("b"))
    return pairs.groupBy("a", "b", "na", "nb").agg(F.count(F.lit(1)).alias("shared"))


def _subsets(arr):
    """All non-empty subsets of a short array, each in the array's order."""
    none = F.array(F.array().cast("array<int>"))
    every = F.aggregate(arr, none, lambda found, x: F.concat(found, F.transform(found, lambda s: F.concat(s, F.array(x)))))
    return F.slice(every, F.lit(2), F.size(every))


def candidate_sets(distinct_sets: DataFrame, k: int, max_hot_tags: int = 8, hot_min_sets: int = 64) -> DataFrame:
    """``a, b, jaccard`` for each distinct set ``a``: candidate sets ``b`` that include its
    ``k + 1`` most similar other sets (by Jaccard, then ``sid``).

    Pairs that share only common tags are not enumerated. For every subset
    ``S`` of common tags it is enough to keep the ``k + 2`` smallest sets (by
    size, then ``sid``) containing ``S``, because every other such set ranks
    behind at least ``k + 1`` of them for any set that shares ``S`` with it. So
    the work grows with the number of sets, not of their pairs.

    Subsets are taken of at most ``max_hot_tags`` tags of a set, the most
    common ones. Its other tags, and tags of fewer than ``hot_min_sets`` sets,
    are compared with all sets that carry them. For pairs found through a
    subset, ``jaccard`` counts the tags of that subset only; the best subset of
    each of the ``k + 1`` most similar sets gives the true value.
    """
    members = distinct_sets.select("sid", "n", F.explode("tset").alias("tag"))
    sizes = members.groupBy("tag").agg(F.count(F.lit(1)).alias("_sets"))
    # Common tags have small codes.
    codes = number_rows(sizes, order=[F.col("_sets").desc(), "tag"], name="code").checkpoint()
    common = codes.where(F.col("_sets") >= hot_min_sets).count()
    coded = lookup_join(members, codes.select("tag", "code"), ["tag"], "inner").groupBy("sid", "n").agg(
        F.sort_array(F.collect_list("code")).alias("codes"))
    head = F.slice(F.filter("codes", lambda c: c <= common), 1, max_hot_tags)
    coded = coded.withColumn("head", head).checkpoint()

    subsets = coded.where(F.size("head") > 0).select("sid", "n", F.explode(_subsets(F.col("head"))).alias("s"))
    smallest = Window.partitionBy("s").orderBy("n", "sid")
    lists = (subsets.withColumn("_r", F.row_number().over(smallest)).where(F.col("_r") <= k + 2)
             .groupBy("s").agg(F.collect_list(F.struct(F.col("sid").alias("b"), F.col("n").alias("nb"))).alias("_l")))
    shared = F.size("s")
    through_subsets = lookup_join(subsets, lists, ["s"], "inner").select(
        F.col("sid").alias("a"), F.col("n").alias("na"), "s", F.inline("_l")).where(F.col("a") != F.col("b")).select(
        "a", "b", (shared / (F.col("na") + F.col("nb") - shared)).alias("jaccard"))

    every = coded.select(F.col("sid").alias("b"), F.col("n").alias("nb"), F.col("codes").alias("cb"), F.explode("codes").alias("code"))
    rest = coded.select(F.col("sid").alias("a"), F.col("n").alias("na"), F.col("codes").alias("ca"),
                        F.explode(F.array_except("codes", "head")).alias("code"))
    shared = F.size(F.array_intersect("ca", "cb"))
    through_rest = rest.join(every, "code").where(F.col("a") != F.col("b")).select(
        "a", "b", (shared / (F.col("na") + F.col("nb") - shared)).alias("jaccard"))
    # Either set of a pair may be the one whose other tags include a shared one.
    through_rest = through_rest.select(F.explode(F.array(
        F.struct("a", "b", "jaccard"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "jaccard"))).alias("p")).select("p.*")
    both = through_subsets.unionByName(through_rest)
    return both.repartition("a").groupBy("a", "b").agg(F.max("jaccard").alias("jaccard"))


def top_similar(sets: DataFrame, k: int = 5, **hot_opts) -> DataFrame:
    """``id, rank, other_id, jaccard``: for each talk, the ``k`` other talks with the highest
    Jaccard similarity above 0, ties by other id.

    Per distinct set only its ``k + 1`` best candidate sets, ordered by
    (Jaccard descending, smallest member id), can supply a talk's top ``k``:
    every set ranked ahead of a talk's set contributes at least one talk
    ranked ahead of it. So candidates are cut to those sets before their ids
    are expanded, and the cut loses nothing.
    """
    firsts = with_set_ids(smallest_ids(sets, k + 1)).checkpoint()
    scored = candidate_sets(firsts, k, **hot_opts)
    wb = Window.partitionBy("a").orderBy(F.col("jaccard").desc(), F.col("b").asc())
    near = scored.withColumn("_r", F.row_number().over(wb)).where(F.col("_r") <= k + 1)
    others = near.join(firsts.select(F.col("sid").alias("b"), "ids"), "b").select(
        "a", "jaccard", F.explode("ids").alias("other_id"))
    same = firsts.select(F.col("sid").alias("a"), F.lit(1.0).alias("jaccard"), F.explode("ids").alias("other_id"))
    cand = others.unionByName(same)
    w = Window.partitionBy("a").orderBy(F.col("jaccard").desc(), F.col("other_id").asc())
    best = (cand.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k + 1)
            .groupBy("a").agg(F.sort_array(F.collect_list(F.struct("_r", "other_id", "jaccard"))).alias("cands")))
    best = best.join(firsts.select(F.col("sid").alias("a"), "tset"), "a").drop("a")
    per_talk = lookup_join(sets.select("id", "tset"), best, ["tset"], "inner")
    mine = F.filter("cands", lambda c: c["other_id"] != F.col("id"))
    return per_talk.select("id", F.posexplode(F.slice(mine, 1, k)).alias("_p", "c")).select(
        "id", (F.col("_p") + 1).cast("int").alias("rank"), F.col("c.other_id").alias("other_id"),
        F.col("c.jaccard").alias("jaccard"))


def _left_out(sets: DataFrame, keep) -> DataFrame:
    """``key, id, n, out``: for each set that ``keep`` allows, its tags without each one of them in turn."""
    return sets.where(keep).select("id", "n", "tset", F.explode("tset").alias("out")).select(
        F.array_remove("tset", F.col("out")).alias("key"), "id", "n", "out")


def _pairs_one_tag_apart(sets: DataFrame, threshold: float) -> DataFrame:
    """``x, y, est_jaccard``: pairs of talks with equal tag sets, or where each set has at most one
    tag that the other lacks.

    The shared tags are then either set, whole or without one tag. Joined on
    them, talks meet only in pairs that are reported, and each pair once.
    """
    whole = sets.select(F.col("tset").alias("key"), "id", "n", F.lit(None).cast("string").alias("out"))
    smaller = whole.select("key", F.col("id").alias("x"))
    # A set of n tags has Jaccard (n - 1) / n with one of its subsets, and (n - 1) / (n + 1) with a set that swaps a tag.
    larger = whole.unionByName(_left_out(sets, (F.col("n") - 1) / F.col("n") >= threshold)).select(
        "key", F.col("id").alias("y"), "n", "out")
    nested = smaller.join(larger, "key").where(F.col("out").isNotNull() | (F.col("x") < F.col("y"))).select(
        "x", "y", (F.size("key") / F.col("n")).alias("est_jaccard"))
    swaps = _left_out(sets, (F.col("n") - 1) / (F.col("n") + 1) >= threshold)
    swapped = (swaps.select("key", F.col("id").alias("x"), F.col("out").alias("_x"))
               .join(swaps.select("key", F.col("id").alias("y"), "n", F.col("out").alias("_y")), "key")
               .where((F.col("x") < F.col("y")) & (F.col("_x") != F.col("_y")))
               .select("x", "y", (F.size("key") / (F.col("n") + 1)).alias("est_jaccard")))
    return nested.unionByName(swapped)


def rare_tags(distinct_sets: DataFrame, threshold: float, width: int) -> DataFrame:
    """``tset, tags, key``: each distinct set, its tags from rare to common, and every choice of
    ``width`` of its rarest tags, taken from so many that two sets with Jaccard at least
    ``threshold`` and ``width`` shared tags have a choice in common.

    Such sets share at least ``threshold`` times the tags of either. With all
    tags in one order, the first ``width`` shared tags are therefore followed
    by so many others in both sets that they stand among the first ones of each.
    """
    tags = distinct_sets.select("tset", F.explode("tset").alias("tag"))
    ranked = lookup_join(tags, tags.groupBy("tag").agg(F.count(F.lit(1)).alias("_sets")), ["tag"], "inner")
    ordered = ranked.groupBy("tset").agg(F.transform(
        F.sort_array(F.collect_list(F.struct("_sets", "tag"))), lambda t: t["tag"]).alias("tags"))
    # Rounding must not make the least overlap larger than it is.
    overlap = F.ceil(F.size("tset") * F.lit(threshold) - F.lit(1e-9)).cast("int")
    first = F.slice("tags", F.lit(1), F.size("tset") - overlap + width)
    choices = F.aggregate(first, F.array(F.array().cast("array<string>")), lambda found, x: F.concat(found, F.transform(
        F.filter(found, lambda s: F.size(s) < width), lambda s: F.concat(s, F.array(x)))))
    return ordered.select("tset", "tags", F.explode(F.filter(choices, lambda s: F.size(s) == width)).alias("key"))


def _pairs_further_apart(sets: DataFrame, threshold: float) -> DataFrame:
    """``x, y, est_jaccard``: the other pairs of talks, where one set has two tags or more that the
    other lacks. Only large sets can be that similar; those that share their rarest tags are compared."""
    # The larger set has n tags, of which at least threshold * n are shared and at least two are not.
    large = F.size("tset") * (1 - threshold) >= 2 - 1e-9
    partner = F.size("tset") * (1 - threshold) >= 2 * threshold - 1e-9
    # They share at least 2 * threshold / (1 - threshold) tags, which are three or more from 0.6 on.
    rare = rare_tags(sets.where(partner).select("tset").distinct(), threshold, width=3 if threshold >= 0.6 else 1)
    a = rare.where(large).select(F.col("tset").alias("a"), F.col("tags").alias("_a"), "key")
    b = rare.select(F.col("tset").alias("b"), F.col("tags").alias("_b"), "key")
    shared = F.array_intersect("_a", "_b")
    inter, na, nb = F.size(shared), F.size("a"), F.size("b")
    # Sets may share many choices of tags; their first shared tags are only one of them.
    close = (a.join(b, "key").where((na > nb) | ((na == nb) & (F.col("a") < F.col("b"))))
             .where((F.slice(shared, 1, F.size("key")) == F.col("key")) & (na - inter >= 2))
             .select("a", "b", (inter / (na + nb - inter)).alias("est_jaccard")).where(F.col("est_jaccard") >= threshold))
    members = sets.select("tset", "id")
    return (close.join(sets.where(large).select(F.col("tset").alias("a"), F.col("id").alias("x")), "a")
            .join(members.select(F.col("tset").alias("b"), F.col("id").alias("y")), "b").select("x", "y", "est_jaccard"))


def near_duplicate_pairs(sets: DataFrame, threshold: float = 0.75) -> DataFrame:
    """``id_a, id_b, est_jaccard`` (``id_a < id_b``) for all talks whose tag sets have Jaccard at
    least ``threshold``.

    No pair is missed, and the reported value is the true Jaccard. Apart from
    the pairs that it reports, the work grows with the number of talks.
    """
    sets = sets.select("id", "tset", "n").checkpoint()  # read by every join below
    both = _pairs_one_tag_apart(sets, threshold).unionByName(_pairs_further_apart(sets, threshold))
    return both.select(F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "est_jaccard")
