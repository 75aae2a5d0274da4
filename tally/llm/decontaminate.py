"""Benchmark decontamination by winnowing, in DataFrame functions only.

Documents and benchmark items are split into words; a *window* is ``length`` consecutive
words.  Of every ``length - gram + 1`` consecutive word ``gram``-grams only the one with the
smallest hash is kept as a fingerprint.  Two texts that share a window keep the same
fingerprint inside it, so a join on fingerprints meets every shared window.  Each hit is
then extended word by word to the windows that really are shared.

Items shorter than ``length`` words count as one window of their own length, and are
fingerprinted and matched per length in the same way.

The fingerprints of the benchmark are broadcast in blocks of fixed size, so documents are
read once per block and never shuffled; only hits and one small row per document are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tally.llm.common import stored, table, text_mark, without_rows

#: ASCII characters other than digits and letters separate words.
SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Words per fingerprinted gram.
GRAM = 6

#: Fingerprints of the benchmark that are broadcast at once (about 100 bytes each).
BLOCK_FINGERPRINTS = 500_000


def words_column(text: Column) -> Column:
    """Words of a text with A-Z lower-cased; null and empty texts have none."""
    # All separators become line feeds: splitting at one plain character needs no regular expression.
    spaced = F.translate(F.coalesce(text, F.lit("")), _UPPER + SEPARATORS, _LOWER + "\n" * len(SEPARATORS))
    return F.array_remove(F.split(spaced, "\n"), "")


def _runs(df: DataFrame, column: str, length: int, combine: str) -> DataFrame:
    """Replace each element of an array column by the combination of it and the next ``length`` - 1.

    Spans double in length, so a run of n costs about log2(n) passes over the array.  Runs that
    would pass the end of the array are cut off last.
    """
    have, spans = 1, {1: column}
    while have < length:
        step = max(n for n in spans if n <= length - have)
        name = f"{column}_{have + step}"
        # The array for ``step``, moved ahead by ``have`` places, ends the combined spans.
        df = df.withColumn(name, F.expr(
            f"zip_with({spans[have]}, slice({spans[step]}, {have + 1}, size({column})), (a, b) -> {combine})"))
        have += step
        spans[have] = name
    whole = F.expr(f"slice({spans[length]}, 1, greatest(0, size({column}) - {length - 1}))")
    return df.withColumn(column, whole).drop(*(n for n in spans.values() if n != column))


def _with_fingerprints(df: DataFrame, lengths: list[int]) -> DataFrame:
    """Add ``prints``, the fingerprints of the column ``words`` for each window length."""
    for n in lengths:
        gram = min(GRAM, n)
        df = df.withColumn(f"h{n}", F.expr("transform(words, w -> xxhash64(w))"))
        df = _runs(df, f"h{n}", gram, "xxhash64(a, b)")
        df = _runs(df, f"h{n}", n - gram + 1, "least(a, b)")
    return df.withColumn("prints", F.array_distinct(F.concat(*(f"h{n}" for n in lengths)))).drop(*(f"h{n}" for n in lengths))


#: Places of a fingerprinted gram in a document, each extended to the windows that hold it
#: at the same place in both texts.
_EXTENDED = """
flatten(transform(
  filter(sequence(0, greatest(0, size(words) - gram)),
         i -> words[i] = item_words[item_at] AND size(words) >= i + gram AND forall(sequence(0, gram - 1), k -> words[i + k] = item_words[item_at + k])),
  i -> transform(
    filter(sequence(0, length - gram),
           back -> i >= back AND item_at >= back AND i - back + length <= size(words)
                   AND item_at - back + length <= size(item_words) AND words[i - back] = item_words[item_at - back]
                   AND forall(sequence(0, length - 1), k -> words[i - back + k] = item_words[item_at - back + k])),
    back -> struct(i - back AS start, i - back + length AS stop))))
"""

#: Words covered by a sorted array of half-open spans.
_COVERED = """
aggregate(array_sort(flatten(spans)), struct(0 AS stop, 0L AS n),
  (done, s) -> struct(greatest(done.stop, s.stop) AS stop,
                      done.n + greatest(0, s.stop - greatest(done.stop, s.start)) AS n),
  done -> done.n)
"""


def contamination(docs: DataFrame, items: DataFrame, length: int = 13) -> DataFrame:
    """Overlap of every row of ``docs`` (doc_id, text) with ``items`` (item_id, text).

    Returns doc_id, ``mark`` (a hash of the text), n_words, n_hit (words inside a shared window) and ``items`` (sorted
    distinct ids, as strings, of items with a shared window).  A null or empty text has no
    words and no hits.  Repeated rows give repeated results.  Items without an id still hit
    words but are not listed.
    """
    items = items.select("item_id", words_column(F.col("text")).alias("item_words")).where("size(item_words) > 0")
    items = stored(items.withColumn("length", F.least(F.size("item_words"), F.lit(length))), "benchmark-words")
    lengths = sorted(r.length for r in items.select("length").distinct().collect())
    docs = docs.select("doc_id", text_mark().alias("mark"), words_column(F.col("text")).alias("words"))
    if not lengths:
        return docs.select("doc_id", "mark", F.size("words").cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
                           F.array().cast("array<string>").alias("items"))
    prints = None
    for n in lengths:
        gram = min(GRAM, n)
        own = _with_fingerprints(items.where(F.col("length") == n).withColumnRenamed("item_words", "words"), [n])
        # The same hash as a document's, with each place of the item where it occurs.
        grams = _runs(own.withColumn("g", F.expr("transform(words, w -> xxhash64(w))")), "g", gram, "xxhash64(a, b)")
        places = grams.select("item_id", F.col("words").alias("item_words"), "length", F.lit(gram).alias("gram"), "prints",
                              F.posexplode("g").alias("item_at", "print")).where("array_contains(prints, print)").drop("prints")
        prints = places if prints is None else prints.unionByName(places)
    prints = stored(prints, "benchmark-prints")
    blocks = max(1, -(-prints.count() // BLOCK_FINGERPRINTS))
    # A null fingerprint stands for the document itself, so that those without a hit stay in
    # the flow.  The outer form keeps the optimizer from computing fingerprints a second time
    # to drop empty arrays.
    marked = _with_fingerprints(docs, lengths).select(
        "doc_id", "mark", "words", F.explode_outer(F.expr("concat(array(cast(null AS long)), prints)")).alias("print"))
    found = None
    for block in range(blocks):
        part = prints.where(F.pmod("print", F.lit(blocks)) == block) if blocks > 1 else prints
        flow = marked.join(F.broadcast(part), "print", "left").where(
            "item_words IS NOT NULL" + (" OR print IS NULL" if block == 0 else ""))
        found = flow if found is None else found.unionByName(flow)
    # Hits that extend to no window stay: a filter on their spans would be merged into the one
    # above, and every fingerprint would then carry a copy of its document's words.
    hits = found.select(
        "doc_id", "mark", F.when(F.col("print").isNull(), F.size("words")).alias("n_words"), "item_id",
        F.when(F.col("print").isNotNull(), F.expr(_EXTENDED)).alias("spans"))
    per_doc = hits.groupBy("doc_id", "mark").agg(
        F.max("n_words").cast("long").alias("n_words"), F.count("n_words").alias("copies"),
        F.collect_set("spans").alias("spans"), F.collect_set(F.when(F.size("spans") > 0, F.col("item_id"))).alias("ids"))
    return per_doc.select(
        "doc_id", "mark", "n_words", F.expr(_COVERED).alias("n_hit"), F.array_sort(F.transform("ids", lambda i: i.cast("string"))).alias("items"),
        F.explode(F.expr("array_repeat(0, int(copies))")).alias("_copy")).drop("_copy")


def _contaminated() -> Column:
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def document_contamination(spark, tables_dir):
    """Words of every document that benchmark items share, and whether it is contaminated (5 %)."""
    found = contamination(table(spark, tables_dir, "documents", "doc_id", "text"),
                          table(spark, tables_dir, "benchmark", "item_id", "text"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), _contaminated().alias("contaminated"))


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` of which benchmark windows cover less than 5 % of the words."""
    return without_rows(docs, contamination(docs, items).where(_contaminated()))
