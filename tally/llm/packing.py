"""Best-fit packing of documents into training sequences under conflict constraints.

A sequence (bin) of ``capacity`` words never holds two pieces of one source, nor two of one
duplicate cluster.  Documents longer than a bin are cut at word boundaries into full bins
and a rest.  Pieces are spread evenly over blocks by hash and each block is packed on its
own, largest piece first: bins are kept in order of their residual room, each with bitmaps
of the sources and clusters inside, and the search goes from the smallest room that fits to
the next larger one until a bin without a conflict is found.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tally.llm.common import stored, table
from tally.session import ship_package

#: Pieces per block on average; a block is one task's unit of work.
BLOCK_PIECES = 4000


def pack_block(sizes: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[tuple[int, int]]:
    """(bin, place in bin) of each piece; pieces must come largest first.

    Bins with the same room and the same source bitmap form one stack, so a search passes
    over all of them at once where the source conflicts.
    """
    rooms: list[int] = []                       # distinct residual rooms, ascending
    stacks: dict[int, dict[int, list[int]]] = {}  # room -> source bitmap -> bins
    inside: list[int] = []                      # per bin: bitmap of clusters
    filled: list[int] = []
    out = []
    for size, source, cluster in zip(sizes, sources, clusters):
        source_bit, cluster_bit, chosen = 1 << source, 1 << cluster, -1
        at = bisect_left(rooms, size)
        while at < len(rooms) and chosen < 0:
            room = rooms[at]
            for bitmap, bins in stacks[room].items():
                if bitmap & source_bit:
                    continue
                k = next((k for k in range(len(bins) - 1, -1, -1) if not inside[bins[k]] & cluster_bit), -1)
                if k >= 0:
                    chosen = bins.pop(k)
                    if not bins:
                        del stacks[room][bitmap]
                        if not stacks[room]:
                            del stacks[room], rooms[at]
                    break
            at += 1
        if chosen < 0:
            chosen, room, bitmap = len(inside), capacity, 0
            inside.append(0)
            filled.append(0)
        out.append((chosen, filled[chosen]))
        filled[chosen] += 1
        inside[chosen] |= cluster_bit
        room, bitmap = room - size, bitmap | source_bit
        if room > 0:
            if room not in stacks:
                stacks[room] = {}
                insort(rooms, room)
            stacks[room].setdefault(bitmap, []).append(chosen)
    return out


def pack_documents(docs: DataFrame, capacity: int = 2048, cluster: str | None = None) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text, source) into bins of ``capacity`` words.

    Returns one row per piece: doc_id, part, first_word and n_words (its span of the text's
    white-space separated words), bin_id and place (its order in the bin).  Rows with equal
    words in equal order, upper or lower case, form a duplicate cluster; the column named by ``cluster``, such as
    the component of near copies, takes its place where it is not null.  A text without
    words gives one piece of no words and no bin.  Rows without a source conflict with each
    other as if they shared one.
    """
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    same = F.xxhash64(F.trim(F.regexp_replace(F.lower("text"), r"[\x20\x09-\x0D]+", " ")))
    if cluster:
        same = F.when(F.col(cluster).isNotNull(), F.xxhash64(cluster)).otherwise(same)
    sized = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"),
                        F.coalesce(words, F.lit(0)).cast("long").alias("total"), same.alias("cluster"))
    # Both kinds of piece below start from the sizes; the texts are read once.
    sized = stored(sized, "document-sizes")
    pieces = sized.select("*", F.explode(F.expr(f"sequence(0L, greatest(0L, (total - 1) div {capacity}))")).alias("part")).select(
        "doc_id", "source", "cluster", "part", (F.col("part") * capacity).alias("first_word"),
        F.least(F.lit(capacity), F.col("total") - F.col("part") * capacity).alias("n_words"))
    whole = pieces.where((F.col("n_words") == 0) | (F.col("n_words") == capacity)).select(
        "doc_id", "part", "first_word", "n_words",
        F.when(F.col("n_words") > 0, F.concat_ws("-", F.lit("full"), F.col("doc_id"), F.hex("cluster"), F.col("part"),
                                                 F.hex(F.monotonically_increasing_id()))).alias("bin_id"),
        F.when(F.col("n_words") > 0, 0).alias("place"))
    rest = pieces.where((F.col("n_words") > 0) & (F.col("n_words") < capacity))
    blocks = max(1, -(-sized.count() // BLOCK_PIECES))
    ship_package(docs.sparkSession)

    def pack(key, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["n_words", "doc_id", "cluster"], ascending=[False, True, True], kind="stable")
        codes = [pd.factorize(block[c])[0].tolist() for c in ("source", "cluster")]
        placed = pack_block(block["n_words"].tolist(), *codes, capacity)
        block["bin_id"] = [f"{key[0]}-{b}" for b, _ in placed]
        block["place"] = [p for _, p in placed]
        return block[["doc_id", "part", "first_word", "n_words", "bin_id", "place"]]

    # The row's text takes part in the hash, so rows without an id spread too.
    spread = rest.withColumn("block", F.pmod(F.xxhash64("doc_id", "cluster", F.monotonically_increasing_id()), F.lit(blocks)))
    packed = spread.groupBy("block").applyInPandas(
        pack, "doc_id long, part long, first_word long, n_words long, bin_id string, place int")
    return packed.unionByName(whole)


def packed_documents(spark, tables_dir):
    """All documents in training sequences of 2,048 words."""
    return pack_documents(table(spark, tables_dir, "documents", "doc_id", "text", "source"))
