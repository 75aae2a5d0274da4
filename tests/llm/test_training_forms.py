"""Tokenizing and fill-in-the-middle against the tokenizer library and plain loops, on texts made up for the tests."""

import hashlib
import os
import random
import re

import pytest
from tokenizers import Tokenizer

from tally.llm.bpe import decode_tokens, encode_texts, tokenized_documents
from tally.llm.fill_middle import document_fill_in_middle, fill_in_middle, restored_text


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    odd = "aeinst AEΣς'sdé́ßİ1٣.,!\t\n  \x00\x1c͸中\U0001f600<>PSM"
    texts = ["", None, " \n", "a", "Don't you'll we're", "ΟΔΟΣ ΟΔΟΣ", "<|endoftext|>End<|startoftext|>", "x<P>y", "<S", "émigré <M",
             "tokens " * 3000, "a" * 30000, "\U00010d50\U0001faea new letters"]
    texts += ["".join(rng.choice(odd) for _ in range(rng.randrange(1, 120))) for _ in range(150)]
    return [(i, t, 1) for i, t in enumerate(texts)] + [(3, "a", 2), (3, "a", 2), (None, "no id", 3)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Extra columns may carry names that the operators use themselves.
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, ids int, output string")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokens_equal_those_of_the_library(docs, rows, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library = Tokenizer.from_file(path)
    want = []
    for doc_id, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((doc_id, ids, library.decode(ids, skip_special_tokens=False)))
    got = [tuple(r) for r in decode_tokens(encode_texts(docs, path), path).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def _transformed(doc_id, text, by_unit=True):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]" if by_unit else r"(?s).", text)
    n = len(units)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    if h[3] % 100 < 20:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("by_unit", [True, False])
def test_fill_in_middle_equals_a_plain_loop_and_turns_back(docs, rows, by_unit):
    found = fill_in_middle(docs, by_unit=by_unit).withColumn("restored", restored_text()).collect()
    want = [_transformed(doc_id, text, by_unit) + (text or "",) for doc_id, text, _ in rows]
    assert {r[2] for r in want} == {"plain", "psm", "spm"}
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_jobs_on_tables_and_on_an_empty_table(spark, docs, rows, scratch):
    docs.write.parquet(f"{scratch}/full/documents.parquet")
    docs.limit(0).write.parquet(f"{scratch}/empty/documents.parquet")
    assert tokenized_documents(spark, f"{scratch}/empty").count() == document_fill_in_middle(spark, f"{scratch}/empty").count() == 0
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = tokenized_documents(spark, f"{scratch}/full")
    assert encoded.dtypes == [("doc_id", "bigint"), ("n_tokens", "bigint"), ("ids_sha256", "string"), ("decoded_sha256", "string")]
    want = []
    for doc_id, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((doc_id, len(ids), _sha(" ".join(map(str, ids))), _sha(library.decode(ids, skip_special_tokens=False))))
    assert sorted(map(tuple, encoded.collect()), key=str) == sorted(want, key=str)
    middle = document_fill_in_middle(spark, f"{scratch}/full")
    want = [(*r[:5], _sha(r[5]), _sha(text or "")) for (i, text, _) in rows for r in [_transformed(i, text)]]
    assert sorted(map(tuple, middle.collect()), key=str) == sorted(want, key=str)
