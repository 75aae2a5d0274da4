"""Similarity join of documents on word-shingle sets (Jaccard), as a grouped prefix join.

Two sets with a Jaccard similarity of at least ``percent`` / 100 share a token in the first
``n - ceil(percent * n / 100) + 1`` tokens of any common order.  The order used here puts
rare shingles first, by document frequencies counted over all documents, so frequent
passages seldom enter a prefix.  Of the smaller set of a pair an even shorter prefix does: since
the sets share at least ``2p / (100 + p)`` of it, a token among the first
``n - ceil(2 * percent * n / (100 + percent)) + 1`` lies in the other set's prefix.

1. Documents with equal sets form one class.  Classes with the same size and the same
   prefix form one group; only groups are indexed by their prefix tokens.
2. Each group is paired with the group of the smallest set of each of its tokens, and the pairs are
   verified.  This star joins most of a family of copies with one pair per member.
3. Every other pair of groups with compatible sizes and signatures that shares a token early enough
   in both sets, and is not yet within one component, is expanded to its members and
   verified.  Pairs inside a component cannot change it and are never formed.

The components are therefore exactly those of all links, without listing all links.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tally.llm.common import map_arrow, passing_tables, stored, table, text_mark, without_rows
from tally.llm.components import connected_components
from tally.llm.counts import slot_counts, slots
from tally.llm.textgrams import distinct_per_doc, shingles_of, text_blocks, words_of

_NO_ID = (1 << 63) - 1
#: The words of a set's signature.
_BITS = ("b0", "b1", "b2", "b3", "b4", "b5", "b6", "b7")


def shingle_ranks(texts: DataFrame, words: int) -> np.ndarray:
    """Logarithmic document-frequency rank (0 to 255) per counting slot, over all texts."""
    def keys(data, offsets):
        return distinct_per_doc(*shingles_of(words_of(data, offsets, lower=True), words))[0]

    return np.minimum(np.log2(slot_counts(texts.select("text"), keys) + np.uint64(1)) * 5, 255).astype(np.uint8)


def _ordered_sets(data, offsets, words, ranks):
    """Distinct shingle keys per document, rare ones first."""
    value, doc = shingles_of(words_of(data, offsets, lower=True), words)
    rank = ranks[slots(value)].astype(np.uint64)
    # The low bits of the hash follow the rank, as the slot bits say little within a rank.
    return distinct_per_doc((rank << np.uint64(56)) | (value & np.uint64((1 << 56) - 1)), doc)


def _signatures(keys, starts) -> dict[str, np.ndarray]:
    """512 bits per set, as eight words: each bit is the parity of the tokens that hash to it."""
    bit = keys * np.uint64(0x9FB21C651E98DF25) >> np.uint64(55)
    out = {}
    for word, name in enumerate(_BITS):
        flips = np.where(bit >> np.uint64(6) == word, np.uint64(1) << (bit & np.uint64(63)), np.uint64(0))
        parity = np.concatenate(([np.uint64(0)], np.bitwise_xor.accumulate(flips)))
        out[name] = (parity[starts[1:]] ^ parity[starts[:-1]]).view(np.int64)
    return out


def _shingle_sets(docs: DataFrame, words: int, percent: int, ranks, full: bool) -> DataFrame:
    """Per document: set size, two digests of the set, and its prefix (or the full set)."""
    def build(batches):
        for batch in batches:
            ids = batch.column(0)
            for first, last, data, offsets in text_blocks(batch.column(1)):
                keys, doc = _ordered_sets(data, offsets, words, ranks.value)
                n = np.bincount(doc, minlength=last - first)
                starts = np.concatenate(([0], np.cumsum(n)))
                sums = [np.concatenate(([np.uint64(0)], np.cumsum(x))) for x in
                        (keys * np.uint64(0x9FB21C651E98DF25) ^ (keys >> np.uint64(29)),
                         (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) ^ (keys << np.uint64(17)))]
                k1, k2 = ((s[starts[1:]] - s[starts[:-1]]).view(np.int64) for s in sums)
                keep = n if full else np.where(n > 0, n - (-(-n * percent // 100)) + 1, 0)
                tokens = [keys[s:s + k].tobytes() for s, k in zip(starts[:-1], keep)]
                yield pa.RecordBatch.from_pydict({
                    "id": ids.slice(first, last - first),
                    "mark": batch.column(2).slice(first, last - first), "n": pa.array(n, pa.int64()), "k1": pa.array(k1),
                    "k2": pa.array(k2), **_signatures(keys, starts),
                    "tokens": pa.array(tokens, pa.binary())})

    ids = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("id"), "text", text_mark())
    numbers = ", ".join(f"{c} long" for c in ("id", "mark", "n", "k1", "k2", *_BITS))
    return map_arrow(ids, build, f"{numbers}, tokens binary")


def _unpacked(df: DataFrame) -> DataFrame:
    """One row per prefix token of each group, with its ``place`` in the set, from 0."""
    def explode(batches):
        for batch in batches:
            tokens = batch.column(batch.schema.get_field_index("tokens"))
            lengths = np.array([len(t.as_buffer()) // 8 for t in tokens], np.int64)
            rest = pa.RecordBatch.from_arrays([c for c in batch.columns if c is not tokens][:-1],
                                              names=[f for f in batch.schema.names if f != "tokens"])
            rows = rest.take(pa.array(np.repeat(np.arange(len(lengths)), lengths)))
            flat = np.frombuffer(b"".join(t.as_py() for t in tokens), np.int64)
            place = pa.array(np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths))
            for at in range(0, len(flat), 100_000):
                piece = rows.slice(at, 100_000)
                yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(flat[at:at + 100_000]), place.slice(at, 100_000)],
                                                 names=[*piece.schema.names, "token", "place"])

    kept = [f for f in df.schema.fields if f.name != "tokens"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept) + ", token long, place long"
    return map_arrow(df.select(*(f.name for f in kept), "tokens"), explode, schema)


def _compatible(percent: int) -> str:
    """Sizes (``n1`` the smaller) allow the similarity, and enough prefix tokens are shared for it.

    Tokens that are not counted lie behind the prefix of one of the sets."""
    p = percent
    return (f"100 * n1 >= {p} * n2 AND {100 + p} * (shared + greatest("
            f"(2 * {p} * n1 - 1) div {100 + p}, ({p} * n2 - 1) div 100)) >= {p} * (n1 + n2)")


def _early(percent: int, n: str, place: str, other_n: str) -> str:
    """A token at ``place`` can be the first that a set of ``n`` tokens shares with a similar set of ``other_n``.

    All other shared tokens come behind it."""
    return f"{100 + percent} * ({n} - {place}) >= {percent} * ({n} + {other_n})"


def _near(percent: int, left: str, right: str, set_in_all: str = "{}", set_in_any: str = "{}") -> str:
    """Signatures allow the similarity, as two sets differ in at least as many tokens as their signatures in bits.

    ``left`` and ``right`` turn a column's name into that of either side.  The signature of a
    group has two forms, bits set in all members and bits set in any; a bit counts
    where the members of both groups surely differ."""
    def differ(a: str, b: str, word: str) -> str:
        return f"({a.format(set_in_all.format(word))} & ~{b.format(set_in_any.format(word))})"

    bits = " + ".join(f"bit_count({differ(left, right, w)} | {differ(right, left, w)})" for w in _BITS)
    return f"{100 + percent} * ({bits}) <= {100 - percent} * ({left.format('n')} + {right.format('n')})"


def _verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame, words: int, percent: int, ranks) -> DataFrame:
    """The pairs (a, b) of classes whose full sets are similar enough."""
    pairs = pairs.select("a", "b").distinct()
    for side in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("v").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in ("n", *_BITS)]), side)
    pairs = stored(pairs.where(_near(percent, "{}_a", "{}_b")).select("a", "b"), "shingle-pairs")
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("v")).distinct().join(classes, "v").select("v", "id", "k1", "k2"),
                    "shingle-wanted")
    texts = docs.join(wanted.select(F.col("id").alias("_id")).distinct(),
                      F.coalesce("doc_id", F.lit(_NO_ID)) == F.col("_id"), "left_semi")
    sets = _shingle_sets(texts, words, percent, ranks, full=True).join(wanted, ["id", "k1", "k2"]).select("v", "tokens")
    # Rows that repeat an id and a text give their class the same set again.
    sets = stored(sets, "shingle-sets").dropDuplicates(["v"])

    def similar(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.concatenate((x, y))
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(common * (100 + percent) >= percent * (len(x) + len(y)))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    full = (pairs.join(sets.select(F.col("v").alias("a"), F.col("tokens").alias("x")), "a")
            .join(sets.select(F.col("v").alias("b"), F.col("tokens").alias("y")), "b").select("a", "b", "x", "y"))
    return map_arrow(full, similar, "a long, b long").distinct()


def _components(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): id, mark of the text, set size, component and its key ``top``.

    Where an id is repeated, two components can have the same smallest id but not the same key.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(shingle_ranks(docs, words))
    sets = stored(_shingle_sets(docs, words, percent, ranks, full=False), "shingle-prefixes")

    classes = stored(sets.where("n > 0").groupBy("n", "k1", "k2").agg(F.min("id").alias("id"), *[F.first(c).alias(c) for c in (*_BITS, "tokens")])
                     .withColumn("v", F.monotonically_increasing_id()), "shingle-classes")
    bits = [f"{form}_{c}" for form in ("all", "any") for c in _BITS]
    grouped = stored(classes.groupBy("n", "tokens").agg(F.min("v").alias("g"), *[F.bit_and(c).alias(f"all_{c}") for c in _BITS],
                                                        *[F.bit_or(c).alias(f"any_{c}") for c in _BITS]), "shingle-groups")
    members = classes.join(grouped, ["n", "tokens"]).select("v", "g", "n", "k1", "k2", "id")
    index = stored(_unpacked(grouped.select("g", "n", "tokens")), "shingle-index")
    # Tokens of a single group, or of no smaller set's short prefix, make no pair.
    heads = (index.groupBy("token").agg(F.min(F.when(F.expr(_early(percent, "n", "place", "n")), F.struct("n", "g"))).alias("head"), F.count("*").alias("groups"))
             .where("groups > 1 AND head IS NOT NULL").drop("groups"))
    index = stored(index.join(heads, "token").where("struct(n, g) >= head"), "shingle-shared")

    stars = (index.where("g <> head.g").groupBy("g", F.col("n").alias("n2"), F.col("head.g").alias("head"), F.col("head.n").alias("n1"))
             .agg(F.count("*").alias("shared")).where(_compatible(percent)).select(F.col("g").alias("a"), F.col("head").alias("b")))
    members = stored(members, "shingle-members")
    same_prefix = members.where("v <> g").select(F.col("v").alias("a"), F.col("g").alias("b"))
    links = stored(_verified(stars.unionByName(same_prefix), classes, docs, words, percent, ranks), "shingle-links")
    roots = connected_components(links)
    placed = stored(members.join(roots, members.v == roots.vertex, "left")
                    .select("v", "g", "n", "k1", "k2", "id", F.coalesce("root", "v").alias("root")), "shingle-placed")

    # Groups per token, with the range of components their members lie in.  Most groups of a
    # token tend to lie in one component; they only need to meet the other groups.
    spans = placed.groupBy("g").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    # Signatures join only here, as most tokens have left the index.
    open_index = index.select("token", "g", "n", "place").join(spans.join(grouped.select("g", *bits), "g"), "g")
    common = (open_index.where("low = high").groupBy("token", "low").agg(F.count("*").alias("groups"))
              .groupBy("token").agg(F.max_by("low", "groups").alias("common")))
    open_index = stored(open_index.join(common, "token", "left").withColumn(
        "other", F.expr("low <> high OR low <> common")).drop("common"), "shingle-open")
    left, right = (open_index.select("token", *(F.col(c).alias(c + side) for c in ("g", "n", "place", "low", "high", "other", *bits)))
                   for side in ("_l", "_r"))
    below = "struct(n_l, g_l) < struct(n_r, g_r)"
    across = (left.where("other_l").join(right, "token")
              .where(f"g_l <> g_r AND (NOT other_r OR {below}) "
                     "AND NOT (low_l = high_l AND low_r = high_r AND low_l = low_r) "
                     f"AND 100 * least(n_l, n_r) >= {percent} * greatest(n_l, n_r) "
                     f"AND {_early(percent, 'n_l', 'place_l', 'n_r')} AND {_early(percent, 'n_r', 'place_r', 'n_l')} "
                     f"AND {_near(percent, '{}_l', '{}_r', 'all_{}', 'any_{}')}")
              .selectExpr(f"if({below}, g_l, g_r) AS g1", f"if({below}, g_r, g_l) AS g2").distinct()
              .unionByName(spans.where("low <> high").select(F.col("g").alias("g1"), F.col("g").alias("g2"))))
    one, two = (placed.select(F.col("g").alias(f"g{i}"), F.col("v").alias(v), F.col("root").alias(f"r{i}"))
                for i, v in ((1, "a"), (2, "b")))
    rest = across.join(one, "g1").join(two, "g2").where("r1 <> r2 AND (g1 <> g2 OR a < b)").select("a", "b")
    more = _verified(rest, classes, docs, words, percent, ranks)
    root_of = placed.select("v", "root")
    joined = connected_components(
        more.join(root_of.toDF("a", "ra"), "a").join(root_of.toDF("b", "rb"), "b").select(F.col("ra").alias("a"), F.col("rb").alias("b")))
    tops = placed.join(joined.withColumnRenamed("root", "top"), placed.root == joined.vertex, "left").select(
        "n", "k1", "k2", "id", F.coalesce("top", "root").alias("top"))
    final = tops.join(tops.groupBy("top").agg(F.min("id").alias("component")), "top").select("n", "k1", "k2", "component", "top")
    return (sets.select("id", "mark", "n", "k1", "k2").join(final, ["n", "k1", "k2"], "left")
            .select("id", "mark", "n", "top", F.coalesce("component", "id").alias("component")))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (doc_id, text).

    Texts are split at ASCII white space with A-Z lower-cased.  A text shorter than
    ``words`` counts as one shingle; a null or empty text has none and is linked with
    nothing.  ``component_id`` is the smallest doc_id reachable by links.  Rows without a
    doc_id take part and get the component of their text, null if no linked row has an id.
    Repeated rows are copies like any others.
    """
    return _components(docs.select("doc_id", "text"), words, percent).select(
        F.expr(f"nullif(id, {_NO_ID})").alias("doc_id"), F.col("n").alias("n_shingles"),
        F.expr(f"nullif(component, {_NO_ID})").alias("component_id"))


def document_components(spark, tables_dir):
    """Near copies among all documents: three-word shingles, similarity of at least 0.9."""
    return similar_documents(table(spark, tables_dir, "documents", "doc_id", "text"), words=3, percent=90)


def without_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` (doc_id, text and any others) with one row of each group of near copies.

    The row with the smallest doc_id stays; rows without an id come last.  Of rows equal in
    id and text one stays.  Rows without words are linked with nothing and all stay.
    """
    with passing_tables(docs.sparkSession):
        found = stored(_components(docs.select("doc_id", "text"), words, percent).where("n > 0"), "near-copies", lasting=True)
    rows = found.groupBy("top", "id", "mark").agg(F.count("*").alias("rows"))
    first = found.groupBy("top").agg(F.min(F.struct("id", "mark")).alias("first"))
    chosen = rows.join(first, "top").withColumn("stays", F.struct("id", "mark") == F.col("first"))
    name = F.expr(f"nullif(id, {_NO_ID})").alias("doc_id")
    repeated = docs.join(chosen.where("stays AND rows > 1").select(name, "mark").toDF("_id", "_mark"),
                         (text_mark() == F.col("_mark")) & docs.doc_id.eqNullSafe(F.col("_id")), "left_semi")
    return without_rows(docs, chosen.where("NOT stays OR rows > 1").select(name, "mark")).unionByName(
        repeated.dropDuplicates(["doc_id", "text"]))
