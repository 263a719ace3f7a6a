"""Byte-level BPE encoding and decoding in numpy merge rounds.

Texts are cut into words by character classes, equal words are encoded once,
and the symbols of all new words lie in one flat array. Each round finds the
ranks of all neighbouring pairs by binary search over the sorted pair keys and
merges the lowest-ranked pair of every word.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm.words import polynomial_sums, unscaled
from lendspark.sources.tables import read_table

CACHE_WORDS = 1_000_000
SLICE_CHARS = 500_000
_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
# The characters of Unicode's White_Space property.
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F,
                0x3000]


def _classes() -> np.ndarray:
    kinds = {"L": _LETTER, "N": _NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[_WHITE_SPACE] = _BLANK
    return table


def byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for bytes in the vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def gather(flat: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen rows of a ragged array, one after the other, and the offsets of each."""
    lengths = offsets[rows + 1] - offsets[rows]
    ends = np.zeros(len(rows) + 1, np.int64)
    np.cumsum(lengths, out=ends[1:])
    return flat[np.repeat(offsets[rows] - ends[:-1], lengths) + np.arange(ends[-1])], ends


def ragged(rows: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Byte strings as one flat array with offsets."""
    offsets = np.zeros(len(rows) + 1, np.int64)
    np.cumsum([len(r) for r in rows], out=offsets[1:])
    return np.frombuffer(b"".join(rows), np.uint8), offsets


class Vocabulary:
    """Merge table and token bytes of a byte-level BPE vocabulary file in the tokenizers library's JSON format."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            raw = file.read()
        content = json.loads(raw)
        self.name = hashlib.sha256(raw).hexdigest()
        ids, letters = content["model"]["vocab"], byte_alphabet()
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        tokens = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in ids.items():
            tokens[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            tokens[i] = token.encode()
        self.token_bytes, self.token_offsets = ragged(tokens)
        self.byte_ids = np.zeros(256, np.int64)
        for letter, b in letters.items():
            self.byte_ids[b] = ids[letter]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        self.width = len(tokens)
        keys = np.array([ids[a] * self.width + ids[b] for a, b in pairs], np.min_scalar_type(self.width ** 2))
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]
        self.merged = np.array([ids[a + b] for a, b in pairs])

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols; the number of merges if it has none."""
        keys = (left * self.width + right).astype(self.keys.dtype)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], len(self.keys))

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of each non-empty word, as a flat array with offsets."""
        data, offsets = ragged(words)
        done_ids, done_words = [], []
        symbols, word = self.byte_ids[data], np.repeat(np.arange(len(words)), np.diff(offsets))
        none = len(self.keys)
        rank = np.full(len(symbols), none)
        changed = np.arange(len(symbols))
        while len(symbols):
            changed = changed[changed + 1 < len(symbols)]
            inside = word[changed] == word[changed + 1]
            rank[changed[~inside]] = none
            changed = changed[inside]
            rank[changed] = self.pair_ranks(symbols[changed], symbols[changed + 1])
            rank[-1] = none
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            least = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
            ended = least == none
            done_ids.append(symbols[ended])
            done_words.append(word[ended])
            # In a run of overlapping pairs every second one merges, from the left.
            hit = (rank == least) & ~ended
            index = np.arange(len(hit))
            run_start = np.maximum.accumulate(np.where(hit & ~np.append(False, hit[:-1]), index, 0))
            hit &= (index - run_start) % 2 == 0
            symbols[hit] = self.merged[rank[hit]]
            keep = ~np.append(False, hit[:-1]) & ~ended
            symbols, word, rank, hit = symbols[keep], word[keep], rank[keep], hit[keep]
            hit[:-1] |= hit[1:]  # a merge changes the pairs on both of its sides
            changed = np.flatnonzero(hit)
        ids, owner = np.concatenate([*done_ids, np.zeros(0, np.int64)]), np.concatenate([*done_words, np.zeros(0, np.int64)])
        order = np.argsort(owner, kind="stable")
        return ids[order], np.searchsorted(owner[order], np.arange(len(words) + 1))

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 of the decoded text; bytes that are no valid UTF-8 become replacement characters."""
        return gather(self.token_bytes, self.token_offsets, ids)[0].tobytes().decode("utf-8", "replace").encode()


def _split(text: str, token: str) -> list[tuple[str, bool]]:
    """Parts of a text around a special token, which is marked and kept between them."""
    parts = [(p, False) for p in text.split(token)]
    return [x for part in parts for x in ((token, True), part)][1:]


class Encoder:
    """Encodes many texts, remembering the words it has seen."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.classes = _classes()
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # sorted word hashes
        self.slot = np.zeros(0, np.int64)  # their rows in ids
        self.ids, self.offsets = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _starts(self, chars: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Whether a word starts at each character; `bounds` are the starts of separate texts."""
        kind = self.classes[chars]
        fresh = np.zeros(len(chars) + 3, bool)
        fresh[bounds] = True
        fresh[len(chars):] = True
        start = fresh[:len(chars)].copy()
        start[1:] |= kind[1:] != kind[:-1]
        blank = kind == _BLANK
        # The last blank before a word stands alone, or belongs to the word if it is a space.
        last = np.flatnonzero(blank[:-1] & ~blank[1:] & ~fresh[1:len(chars)])
        start[last] = True
        start[last[chars[last] == 0x20] + 1] = False
        # Contractions: an apostrophe that starts a word takes s, t, m, d, re, ve or ll with it.
        marks = np.flatnonzero((chars == 0x27) & start)
        padded = np.append(chars, [0, 0, 0])
        one = np.where(fresh[marks + 1], 0, padded[marks + 1])
        two = np.where(fresh[marks + 2], 0, padded[marks + 2])
        taken = np.isin(one, [ord(c) for c in "stmd"]) * 1
        for a, b in ("re", "ve", "ll"):
            taken[(one == ord(a)) & (two == ord(b))] = 2
        marks, taken = marks[taken > 0], taken[taken > 0]
        start[marks + 1] = False
        after = marks + taken + 1
        start[after[after < len(chars)]] = True
        return start

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        parts, owner, special = [], [], []
        for i, text in enumerate(texts):
            pieces = [(text, False)]
            for token in self.vocabulary.special:
                if token in text:
                    pieces = [p for piece, whole in pieces for p in ([(piece, True)] if whole else _split(piece, token))]
            for piece, s in pieces:
                if piece:
                    parts.append(piece)
                    owner.append(i)
                    special.append(s)
        joined = "".join(parts)
        chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        if not len(chars):
            return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
        bounds = np.zeros(len(parts) + 1, np.int64)
        np.cumsum([len(p) for p in parts], out=bounds[1:])
        start = self._starts(chars, bounds[:-1])
        for i in np.flatnonzero(special):
            start[bounds[i] + 1:bounds[i + 1]] = False
        begin = np.flatnonzero(start)
        end = np.append(begin[1:], len(chars))
        sums = polynomial_sums((chars.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93))
        hashes = unscaled(sums[end] - sums[begin], begin)
        for i in np.flatnonzero(special):
            hashes[np.searchsorted(begin, bounds[i])] ^= np.uint64(1 << 63)
        distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.known, distinct), max(len(self.known) - 1, 0))
        new = self.known[at] != distinct if len(self.known) else np.ones(len(distinct), bool)
        if new.any():
            spans = [joined[begin[i]:end[i]] for i in first[new]]
            marked = set(bounds[:-1][np.array(special, bool)].tolist())
            ids, offsets = self.vocabulary.merge([s.encode() for s in spans])
            if marked:
                rows = [[self.vocabulary.special[s]] if int(begin[i]) in marked else ids[a:b].tolist()
                        for i, s, a, b in zip(first[new], spans, offsets, offsets[1:])]
                ids, offsets = np.array([x for r in rows for x in r]), np.cumsum([0, *map(len, rows)])
            slots = np.arange(len(spans)) + len(self.offsets) - 1
            known, slot = np.append(self.known, distinct[new]), np.append(self.slot, slots)
            order = np.argsort(known, kind="stable")
            self.known, self.slot = known[order], slot[order]
            self.offsets = np.append(self.offsets, offsets[1:] + len(self.ids))
            self.ids = np.append(self.ids, ids.astype(np.int32))
            at = np.searchsorted(self.known, distinct)
        found, ends = gather(self.ids, self.offsets, self.slot[at][inverse])
        text_start = np.searchsorted(np.array(owner), np.arange(len(texts) + 1))
        offsets = ends[np.searchsorted(begin, bounds[text_start])]
        if len(self.known) > CACHE_WORDS:
            self._forget()
        return found, offsets

    def encode(self, texts: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(index of the first text, ids, offsets) for consecutive runs of texts, each of bounded size."""
        start = size = 0
        for i, text in enumerate(texts):
            if size and size + len(text) > SLICE_CHARS:
                yield start, *self._encode(texts[start:i])
                start, size = i, 0
            size += len(text)
        if start < len(texts):
            yield start, *self._encode(texts[start:])


_encoders: dict[str, Encoder] = {}


def encoder_of(vocabulary: Vocabulary) -> Encoder:
    """The encoder for a vocabulary in this Python worker, which keeps its words between tasks."""
    if vocabulary.name not in _encoders:
        _encoders.clear()
        _encoders[vocabulary.name] = Encoder(vocabulary)
    return _encoders[vocabulary.name]


def default_tokenizer() -> str:
    """The byte-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, token `ids` and the text `decoded` from them for every row of `docs` (columns doc_id and text).

    NULL and empty texts have no ids. A special token written out in a text is
    encoded as that token. Every row gives one row, repeated or not; other
    columns are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(vocabulary.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for start, ids, offsets in encoder.encode(texts):
                decoded = [vocabulary.value.decode(ids[a:b]) for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(decoded)),
                     pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32))),
                     pa.array(decoded, pa.binary()).cast(pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, ids array<int>, decoded string")


def digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, n_tokens and SHA-256 digests of the comma-joined ids and of the decoded text, to compare encoders."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(vocabulary.value)
        numbers, number_offsets = ragged([b"%d," % i for i in range(len(vocabulary.value.token_offsets) - 1)])
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for start, ids, offsets in encoder.encode(texts):
                decimal, ends = gather(numbers, number_offsets, ids)
                cuts = ends[offsets]
                spans = list(zip(offsets, offsets[1:], cuts, cuts[1:]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(spans)), pa.array(np.diff(offsets)),
                     pa.array([hashlib.sha256(decimal[c:max(c, d - 1)]).hexdigest() for _, _, c, d in spans]),
                     pa.array([hashlib.sha256(vocabulary.value.decode(ids[a:b])).hexdigest() for a, b, _, _ in spans])],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded with the default vocabulary."""
    return digests(read_table(spark, tables_dir, "documents"), default_tokenizer())
