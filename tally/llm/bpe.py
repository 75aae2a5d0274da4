"""Byte-pair encoding of whole corpora by a prefix-sharing trie, and decoding.

A text's words repeat, and different words share beginnings.  So the distinct words of a
block of texts go into a trie, and each shared beginning is encoded once.  Two facts about
byte-pair encoding make that possible:

* The encoding of a word's beginning, less its last token, is the encoding of a shorter
  beginning.  One number per trie node, the last token of the encoding up to there, thus
  holds all encodings; a word's tokens are read by stepping back from its end.
* Tokens are the encoding of their joined letters exactly when each neighbouring pair is.
  A node's last token is therefore the one vocabulary entry ending there that may follow
  the last token of the node where it begins.

The trie is walked depth first, which visits its words in sorted order.  Texts are independent, so the work is one narrow pass.
"""

from __future__ import annotations

import json
import os
import unicodedata
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from tally.llm.common import map_arrow, table
from tally.llm.textgrams import text_blocks

#: Letters of words whose encodings a task remembers before it starts afresh.
REMEMBERED_LETTERS = 8_000_000
_END = 0x10000

#: Normalizing steps for which ``_split`` has a fast equivalent.
_LOWER_CASE_WORDS = ["NFC", "Replace", "Lowercase"]


class WordEncoder:
    """Token ids of words under a vocabulary of ranked merges."""

    def __init__(self, vocab: dict[str, int], merges: list, suffix: str | None):
        self.suffix = suffix or ""
        self.ids = {self._letters(token): i for token, i in vocab.items()}
        self.letters = {i: s for s, i in self.ids.items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.ranks, parts = {}, {}
        for rank, (a, b) in enumerate(pairs):
            whole = vocab[a + b]
            self.ranks[vocab[a], vocab[b]] = rank
            parts.setdefault(whole, (vocab[a], vocab[b], rank))
        self.left = {i: self._edge(i, parts, 0) for i in self.letters}
        self.right = {i: self._edge(i, parts, 1) for i in self.letters}
        # A token whose own letters encode differently never occurs.
        for whole, (a, b, rank) in sorted(parts.items(), key=lambda x: x[1][2]):
            if self._first_crossing(a, b) != rank or self.letters[a] not in self.ids or self.letters[b] not in self.ids:
                del self.ids[self.letters[whole]]
        self.longest = max(map(len, self.ids), default=1)
        self.follows: dict[tuple[int, int], bool] = {}

    def _letters(self, token: str) -> str:
        """One character per letter; a letter that ends a word is a letter of its own."""
        if self.suffix and token.endswith(self.suffix) and len(token) > len(self.suffix):
            token = token[:-len(self.suffix)]
            return token[:-1] + chr(ord(token[-1]) + _END)
        return token

    @staticmethod
    def _edge(token: int, parts: dict, side: int) -> list[tuple[int, float]]:
        """The parts of ``token`` at one edge, largest first, each with the rank of the merge that uses it up."""
        edge, until = [], float("inf")
        while True:
            edge.append((token, until))
            if token not in parts:
                return edge
            until, token = parts[token][2], parts[token][side]

    def _first_crossing(self, a: int, b: int) -> float:
        """Rank of the first merge that would join the two tokens, infinite if none does.

        Equal merges are carried out from left to right, so one inside ``a`` goes first."""
        return min((rank for x, x_until in self.right[a] for y, y_until in self.left[b]
                    if (rank := self.ranks.get((x, y))) is not None and rank < x_until and rank <= y_until),
                   default=float("inf"))

    def encode(self, words: list[str]) -> list[list[int]]:
        """Token ids of each of the distinct ``words``.

        Sorted words spell out their trie depth first, so only the path to the current word is kept."""
        if self.suffix:
            words = [word[:-1] + chr(ord(word[-1]) + _END) for word in words]
        found: list[list[int]] = [[]] * len(words)
        ids, follows, longest = self.ids, self.follows, self.longest
        path, last = "", [-1]
        for number in sorted(range(len(words)), key=words.__getitem__):
            word, shared = words[number], 0
            for a, b in zip(path, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for start in range(max(0, end - longest), end):
                    token = ids.get(word[start:end])
                    if token is None:
                        continue
                    before = last[start]
                    fits = follows.get((before, token))
                    if fits is None:
                        fits = follows[before, token] = before < 0 or self._first_crossing(before, token) == float("inf")
                    if fits:
                        last.append(token)
                        break
                else:
                    raise ValueError(f"the vocabulary has no token for the last letter of {word[:end]!r}")
            found[number], path = self._tokens(last), word
        return found

    def _tokens(self, last: list[int]) -> list[int]:
        tokens, at = [], len(last) - 1
        while at:
            tokens.append(last[at])
            at -= len(self.letters[last[at]])
        return tokens[::-1]


class CorpusTokenizer:
    """Encodes and decodes like the ``tokenizers`` library, given the JSON of a byte-level BPE file.

    Truncation, padding and special tokens added around a text are left out; special tokens
    that a text spells out are found, as the library does.
    """

    def __init__(self, spec: str):
        config = json.loads(spec)
        model = config["model"]
        if model["type"] != "BPE" or model.get("dropout") or model.get("byte_fallback") or model.get("continuing_subword_prefix"):
            raise ValueError("only byte-level BPE without dropout, byte fallback and prefixes is supported")
        self.library = Tokenizer.from_str(spec)
        self.words = WordEncoder(model["vocab"], model["merges"], model["end_of_word_suffix"])
        self.known: dict[str, list[int]] = {}
        self.known_letters = 0
        added = config["added_tokens"]
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in added):
            raise ValueError("added tokens must match exactly")
        self.special = {t["content"]: [t["id"]] for t in added}
        longest_first = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.special_pattern = regex.compile("(" + "|".join(longest_first) + ")") if added else None
        self.pieces = {i: piece for piece, i in self.library.get_vocab(with_added_tokens=True).items()}
        self.joined = config["decoder"] is None
        self.letter_of_byte = _byte_letters()
        self.byte_of_letter = {ord(letter): chr(byte) for byte, letter in self.letter_of_byte.items()}
        steps = (config["normalizer"] or {}).get("normalizers", [])
        splits = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
        self.pattern = None
        if ([s["type"] for s in steps] == _LOWER_CASE_WORDS and steps[1]["pattern"] == {"Regex": r"\s+"}
                and [s["type"] for s in splits] == ["Split", "ByteLevel"] and splits[0]["invert"]
                and splits[0]["behavior"] == "Removed" and not splits[1]["use_regex"] and not splits[1]["add_prefix_space"]):
            self.pattern = regex.compile(splits[0]["pattern"]["Regex"])
            self.assigned: set[str] = set()

    def _split(self, text: str) -> list[str]:
        """The words of a stretch of text.

        Python and the library know different Unicode versions, so text with characters
        that only one of them may know is left to the library.
        """
        if self.pattern is None or not text.isascii() and not self._all_assigned(text):
            if self.library.normalizer:
                text = self.library.normalizer.normalize_str(text)
            return [word.translate(self.byte_of_letter).encode("latin-1").decode()
                    for word, _ in self.library.pre_tokenizer.pre_tokenize_str(text)]
        # Only Python gives a capital sigma at the end of a word its own small form.
        return self.pattern.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def _all_assigned(self, text: str) -> bool:
        """Whether this Python's Unicode tables assign every character of ``text``."""
        if fresh := set(text) - self.assigned:
            self.assigned.update(c for c in fresh if unicodedata.category(c) != "Cn")
            return fresh <= self.assigned
        return True

    def _words(self, text: str) -> list[str]:
        if self.special_pattern is None or not self.special_pattern.search(text):
            return self._split(text)
        parts = self.special_pattern.split(text)
        return list(chain.from_iterable([part] if i % 2 else self._split(part) for i, part in enumerate(parts)))

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text; an empty text has none."""
        split = [self._words(text) for text in texts]
        if self.known_letters > REMEMBERED_LETTERS:
            self.known, self.known_letters = {}, 0
        if not self.known:
            self.known.update(self.special)
        fresh = list(set(chain.from_iterable(split)).difference(self.known))
        letters = [word.encode().decode("latin-1").translate(self.letter_of_byte) for word in fresh]
        self.known.update(zip(fresh, self.words.encode(letters)))
        self.known_letters += sum(map(len, fresh))
        return [list(chain.from_iterable(map(self.known.__getitem__, words))) for words in split]

    def decode(self, ids: list[int]) -> str:
        """The text of token ids, special tokens included."""
        return " ".join(map(self.pieces.__getitem__, ids)) if self.joined else self.library.decode(ids, skip_special_tokens=False)


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte.

    Printable bytes stand for themselves and the others are numbered from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


_loaded: dict[str, CorpusTokenizer] = {}


def _tokenizer(spec: str) -> CorpusTokenizer:
    """One tokenizer for each file in a Python worker."""
    if spec not in _loaded:
        _loaded.clear()
        _loaded[spec] = CorpusTokenizer(spec)
    return _loaded[spec]


def _specification(spark: SparkSession, path: str):
    """The tokenizer file, sent to the executors, which need no copy of their own."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of token ids) of every row of ``docs`` (doc_id, text).

    A null or empty text has no tokens.  Repeated rows and rows without an id are encoded
    like any others.
    """
    spec = _specification(docs.sparkSession, tokenizer_path)

    def encode(batches):
        tokenizer = _tokenizer(spec.value)
        for batch in batches:
            texts = batch.column(1)
            for first, last, _, _ in text_blocks(texts):
                found = tokenizer.encode([t or "" for t in texts.slice(first, last - first).to_pylist()])
                starts = np.concatenate(([0], np.cumsum([len(f) for f in found])))
                flat = np.fromiter(chain.from_iterable(found), np.int32, starts[-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first),
                     pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(flat))], names=["doc_id", "ids"])

    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), encode, "doc_id long, ids array<int>")


def decode_tokens(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the column ``decoded``, the text of the ids; null ids give an empty text."""
    spec = _specification(encoded.sparkSession, tokenizer_path)

    def decode(batches):
        tokenizer = _tokenizer(spec.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.slice(at, 256)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array([tokenizer.decode(x or []) for x in rows.column(1).to_pylist()], pa.string())],
                    names=["doc_id", "ids", "decoded"])

    return map_arrow(encoded.select("doc_id", "ids"), decode, "doc_id long, ids array<int>, decoded string")


def tokenized_documents(spark, tables_dir, tokenizer_path: str | None = None):
    """All documents encoded and decoded again: token counts with digests of the ids and of the decoded text.

    ``tokenizer_path`` is ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names, unless given.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_texts(table(spark, tables_dir, "documents", "doc_id", "text"), path)
    return decode_tokens(encoded, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
