"""Corpus operators against brute-force versions on small texts made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from tally.llm import decontaminate, packing, quality_rules, setjoin, shards
from tally.llm.common import stored
from tally.session import checkpoint_dir
from tally.sources.files import HadoopFiles

DOCS = "doc_id long, text string, lang string, source string, extra string"


def _sentence(rng, n):
    return " ".join(rng.choice(("alpha", "beta", "gamma", "delta", "épsilon", "zeta", "Eta", "theta")) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, repeated and missing ids, null, empty and long texts."""
    rng = random.Random(5)
    base = [_sentence(rng, n) for n in (3, 12, 60, 200, 3000)]
    out = [(i, t, "en", "a") for i, t in enumerate(base)]
    near = base[3].split()
    near[100] = "changed"
    out += [(10, base[3], "en", "b"), (11, " ".join(near), "en", "b"), (12, base[2].replace("alpha", "ALPHA"), "en", "b"),
            (13, _sentence(rng, 40) + " " + " ".join(base[3].split()[20:50]) + "\n" + _sentence(rng, 5), "en", "a"),
            (14, None, None, None), (15, "", "en", "a"), (16, " \n ", "en", "a"), (17, "one", "en", None), (18, "One", "en", None),
            (2, base[2], "en", "a"), (2, _sentence(rng, 30), "en", "a"), (None, base[3], "en", "a"), (None, _sentence(rng, 20), "en", "a"),
            (19, "é" * 60, "en", "a"), (20, "x" + "é" * 60, "en", "a"), (21, "ab" * 80, "en", "a"), (22, "ab" * 60 + "end", "en", "a")]
    return [(*r, "x") for r in out]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def _words(text, pattern):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return re.findall(pattern, (text or "").translate(lower))


def _key(row):
    return [(x is None, str(x)) for x in row]


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_components_equal_those_of_all_pairs(docs, rows, words, percent):
    sets = []
    for r in rows:
        w = _words(r[1], r"[^\x20\x09-\x0D]+")
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(rows)))
    for i, j in itertools.combinations(group[:], 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = [(r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group)]
    got = [tuple(r) for r in setjoin.similar_documents(docs, words, percent).collect()]
    assert sorted(got, key=_key) == sorted(want, key=_key)


def test_one_near_copy_stays(docs):
    kept = setjoin.without_near_copies(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert 3 in ids and not {10, 11, 12} & set(ids)
    assert {14, 15, 16, 17} <= set(ids) and 18 not in ids
    assert ids.count(2) == 2 and ids.count(None) == 1


@pytest.mark.parametrize("items", [
    [(1, 3, 20, 60), (2, 3, 30, 45), (None, 3, 21, 34)], [(1, 2, 0, 4), (7, 0, 0, 3), (7, 4, 10, 40)], []])
def test_contamination_equals_brute_force(spark, docs, rows, items):
    texts = [(i, " ".join(rows[d][1].split()[a:b]), "y") for i, d, a, b in items] + [(9, None, "y"), (8, "?!", "y")] * bool(items)
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = {}
    for item, text, _ in texts:
        w = _words(text, pattern)
        for k in range(max(0, len(w) - min(13, len(w)) + 1) if w else 0):
            windows.setdefault(tuple(w[k:k + 13]), set()).add(item)
    want = []
    for r in rows:
        w, hit, found = _words(r[1], pattern), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(w[k:k + n])]
        want.append((r[0], len(w), len(hit), sorted(str(x) for x in found if x is not None)))
    got = decontaminate.contamination(docs, spark.createDataFrame(texts, "item_id long, text string, extra string"))
    got = [(r.doc_id, r.n_words, r.n_hit, list(r["items"])) for r in got.collect()]
    assert sorted(got, key=_key) == sorted(want, key=_key)


def test_contamination_runs_without_python(docs):
    plan = decontaminate.contamination(docs, docs.select(F.col("doc_id").alias("item_id"), "text"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "CartesianProduct" not in plan


def test_quality_statistics_and_outliers(spark):
    rng = random.Random(1)
    clean = [(i, _sentence(rng, rng.randrange(60, 300)), "en", "a", "x") for i in range(400)]
    # Made-up junk: symbols after every word, a repeated word, and a text that is too short.
    junk = [(900, " ".join(w + "###" for w in _sentence(rng, 100).split()), "en", "a", "x"), (901, "word " * 200, "en", "a", "x"),
            (902, "short text", "en", "rare", "x"), (903, None, None, None, "x"), (904, "a b c\na b c\n\n" + _sentence(rng, 60), "en", "a", "x")]
    found = {r.doc_id: r for r in quality_rules.judge_quality(spark.createDataFrame(clean + junk, DOCS)).collect()}
    assert all(found[i].kept for i in range(400)) and len(found) == 405
    assert not any(found[i].kept for i in (900, 901, 902, 903)) and not found[900].base_failed
    r = found[904]
    assert (r.n_words, r.n_dup_lines, r.n_repeat_words, r.n_symbols) == (66, 1, 6, 0) and found[900].n_symbols == 300


def test_tables_of_figures_are_outliers(spark):
    rng = random.Random(3)
    clean = [(i, _sentence(rng, rng.randrange(60, 300)), "en", "a", "x") for i in range(400)]
    # Made-up remains of a table: a bar after every third or fourth word.
    rest = " ".join(w + "|" * (i % 7 in (0, 3)) for i, w in enumerate(_sentence(rng, 100).split()))
    found = {r.doc_id: r for r in quality_rules.judge_quality(spark.createDataFrame([*clean, (900, rest, "en", "a", "x")], DOCS)).collect()}
    assert [i for i, r in found.items() if not r.kept] == [900] and found[900].distance < 64


def test_small_sources_are_judged_by_their_language(spark):
    rng = random.Random(2)
    large = [(i, _sentence(rng, rng.randrange(60, 300)), "en", "large", "x") for i in range(300)]
    # Made-up junk that outnumbers the ordinary texts of the small sources and languages.
    noise = lambda: " ".join(w + "###" for w in _sentence(rng, 100).split())
    small = [(900, noise(), "en", "rare", "x"), (901, noise(), "en", "rare", "x"), (902, _sentence(rng, 100), "en", "other", "x"),
             (903, noise(), "fr", "rare", "x"), (904, noise(), "fr", "rare", "x"), (905, _sentence(rng, 100), None, None, "x")]
    found = {r.doc_id: r.kept for r in quality_rules.judge_quality(spark.createDataFrame(large + small, DOCS)).collect()}
    assert len(found) == 306 and {i for i, kept in found.items() if not kept} == {900, 901, 903, 904}


def test_rendezvous_law(spark, docs):
    many = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    placed = shards.assign_shards(many, [1.0, 1.0, 2.0]).cache()
    assert placed.where("grown_shard <> shard AND grown_shard <> 3").count() == 0
    counts = {r.shard: r for r in placed.groupBy("shard").agg(F.count("*").alias("n"), F.min("slot").alias("a"), F.max("slot").alias("b"),
                                                             F.count_distinct("slot").alias("d")).collect()}
    assert abs(counts[2].n - 10_000) < 400 and abs(counts[0].n - 5_000) < 400
    assert all((r.a, r.b, r.d) == (0, r.n - 1, r.n) for r in counts.values())
    assert shards.assign_shards(docs, [1.0] * 4).count() == docs.count()


def test_packing_keeps_every_word_and_constraint(docs):
    found = packing.pack_documents(docs, capacity=100).collect()
    spans = {}
    for r in found:
        spans.setdefault(r.doc_id, []).append((r.first_word, r.n_words))
    assert sum(n for _, n in spans[4]) == 3000 and len(spans[4]) == 30
    bins = {}
    for r in found:
        if r.bin_id is not None:
            bins.setdefault(r.bin_id, []).append(r)
    assert all(sum(r.n_words for r in b) <= 100 and sorted(r.place for r in b) == list(range(len(b))) for b in bins.values())
    assert {r.doc_id for r in found if r.bin_id is None} == {14, 15, 16}


def test_copies_never_share_a_sequence(spark):
    copies = spark.createDataFrame([(1, "one two", "a", None), (2, "One\ttwo\n", "b", None), (3, "near copy", "c", 7), (4, "near copies", "d", 7)],
                                   "doc_id long, text string, source string, component long")
    bins = {r.doc_id: r.bin_id for r in packing.pack_documents(copies, 100, cluster="component").collect()}
    assert bins[1] != bins[2] and bins[3] != bins[4]
    bins = {r.doc_id: r.bin_id for r in packing.pack_documents(copies, 100).collect()}
    assert bins[1] != bins[2]


def test_block_packing_takes_the_tightest_bin_without_conflict():
    # Rooms after two pieces: 2 (source 0) and 4 (source 1); source 0 must skip the tighter one.
    placed = packing.pack_block([8, 6, 2, 2], [0, 1, 0, 2], [0, 1, 2, 3], 10)
    assert placed == [(0, 0), (1, 0), (1, 1), (0, 1)]


@pytest.mark.parametrize("size, left_out, percent, share", [(100, 8, 95, 20), (400, 64, 80, 10)])
def test_near_copies_just_below_the_threshold_are_hardly_ever_compared(spark, monkeypatch, size, left_out, percent, share):
    # Each text leaves out a few of the same words, so all pairs share many words but too few.
    rng, words = random.Random(5), [f"w{i}" for i in range(size)]
    gaps = [set(rng.sample(words, left_out)) for _ in range(150)]
    texts = [" ".join(w for w in words if w not in gap) for gap in gaps]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [set(t.split()) for t in texts]
    links = [(a, b) for a in range(150) for b in range(a) if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    root = list(range(150))
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    compared = []

    def counted(df, name):
        out = stored(df, name)
        if name == "shingle-pairs":
            compared.append(out.count())
        return out

    monkeypatch.setattr(setjoin, "stored", counted)
    found = setjoin.similar_documents(docs, words=1, percent=percent).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(root))
    assert sum(compared) < 150 * 149 // 2 // share


def _tables_left(spark, job):
    """Names of the tables that ``job`` leaves in the checkpoint folder."""
    folder = checkpoint_dir(spark)
    files = HadoopFiles(spark, folder)
    before = set(files.list_names())
    job()
    return {name.rsplit("-", 2)[0] for name in set(files.list_names()) - before if "-" in name and files.exists(name, "_SUCCESS")}


def test_near_copies_leave_only_the_table_that_the_result_reads(spark):
    docs = spark.createDataFrame([(i, f"one two three four five six {i // 2}") for i in range(8)], "doc_id long, text string")
    assert _tables_left(spark, lambda: setjoin.without_near_copies(docs).count()) == {"near-copies"}
