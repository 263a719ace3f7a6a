"""Packing documents into token sequences of a fixed length, in order, with few broken sentences and little padding.

The tokens of a task's documents form one stream. A dynamic program chooses
where to cut it into windows: every cut costs the padding it leaves plus a
penalty unless it falls between two documents. The best earlier cut within
one window length comes from a monotone queue, so the cost is linear in the
number of places where a cut is allowed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm.bpe import Vocabulary, default_tokenizer, encoder_of
from lendspark.sources.tables import read_table

SENTENCE_PENALTY = 4  # for a cut between two sentences of a document, in tokens of padding
BREAK_PENALTY = 24  # for a cut inside a sentence
BREAK_EVERY = 32  # tokens between the places where a long sentence may be cut


def best_cuts(places: np.ndarray, penalties: np.ndarray, window: int) -> list[int]:
    """Cheapest rising choice of `places` that ends with the last one and leaves no gap over `window`.

    The first window starts at 0. Places rise by at most `window` at a time.
    The cost is the unfilled part of every window plus the penalty of its end.
    """
    at, extra = [0, *places.tolist()], [0, *penalties.tolist()]
    # A window (i, j] costs window - (j - i) + extra[j]; with least[i] = cost[i] + i the padding telescopes.
    least, back = [0] * len(at), [0] * len(at)
    queue, head = [0], 0
    for j in range(1, len(at)):
        reach = at[j] - window
        while at[queue[head]] < reach:
            head += 1
        back[j] = queue[head]
        value = least[j] = least[queue[head]] + window + extra[j]
        while len(queue) > head and least[queue[-1]] >= value:
            queue.pop()
        queue.append(j)
    chosen, j = [], len(at) - 1
    while j:
        chosen.append(at[j])
        j = back[j]
    return chosen[::-1]


def sentence_ends(vocabulary: Vocabulary) -> np.ndarray:
    """Whether each token ends with a full stop, a question or exclamation mark, or a line break."""
    ends = np.zeros(len(vocabulary.token_offsets) - 1, bool)
    filled = np.diff(vocabulary.token_offsets) > 0
    ends[filled] = np.isin(vocabulary.token_bytes[vocabulary.token_offsets[1:][filled] - 1], list(b".!?\n"))
    return ends


def _places(ends_sentence: np.ndarray, doc_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where a cut is allowed and their penalties, for a stream with these document ends."""
    sentences = np.flatnonzero(ends_sentence) + 1
    sure = np.union1d(sentences, doc_ends)
    before = np.append(0, sure[:-1])
    counts = (sure - before - 1) // BREAK_EVERY
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + 1
    breaks = np.repeat(before, counts) + within * BREAK_EVERY
    places = np.concatenate([sure, breaks])
    penalties = np.full(len(places), BREAK_PENALTY)
    penalties[:len(sure)] = np.where(np.isin(sure, doc_ends), 0, SENTENCE_PENALTY)
    order = np.argsort(places, kind="stable")
    return places[order], penalties[order]


class Packer:
    """Cuts a growing stream of documents into windows, holding back the unfinished end of the stream."""

    def __init__(self, ends_sentence: np.ndarray, window: int):
        self.ends_sentence, self.window, self.sequence = ends_sentence, window, 0
        self.tokens = np.zeros(0, np.int32)
        # Of each document in the stream: row number, tokens before the stream, all tokens.
        self.docs = np.zeros((3, 0), np.int64)

    def add(self, rows: np.ndarray, tokens: np.ndarray, lengths: np.ndarray, last: bool) -> tuple[np.ndarray, ...]:
        """Pieces (row, start, length, doc_tokens, sequence, offset, stream position) and the tokens they refer to."""
        held = self.docs[2] - self.docs[1]
        if self.docs.shape[1]:
            held[-1] = len(self.tokens) - held[:-1].sum()
        stream = np.concatenate([self.tokens, tokens])
        docs = np.concatenate([self.docs, np.stack([rows, np.zeros_like(rows), lengths])], axis=1)
        doc_ends = np.cumsum(np.concatenate([held, lengths]))
        if not len(stream):
            return np.zeros((7, 0), np.int64), stream
        cuts = np.array(best_cuts(*_places(self.ends_sentence[stream], doc_ends), self.window))
        kept = len(cuts) if last else len(cuts) - 1
        end = cuts[kept - 1] if kept else 0
        piece_ends = np.union1d(doc_ends[doc_ends <= end], cuts[:kept])
        begin = np.append(0, piece_ends[:-1])[:len(piece_ends)]
        doc = np.searchsorted(doc_ends, begin, side="right")
        doc_begin = np.append(0, doc_ends[:-1])
        window = np.searchsorted(cuts, begin, side="right")
        pieces = np.stack([docs[0][doc], docs[1][doc] + begin - doc_begin[doc], piece_ends - begin, docs[2][doc],
                           self.sequence + window, begin - np.append(0, cuts)[window], begin])
        self.sequence += kept
        rest = doc_ends > end
        self.tokens, self.docs = stream[end:].copy(), docs[:, rest].copy()
        if rest.any() and doc_begin[rest][0] < end:
            self.docs[1, 0] += end - doc_begin[rest][0]
        return pieces, stream


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = 1024) -> DataFrame:
    """One row per piece of a document in a sequence of at most `window` tokens.

    Each document's ids are followed by one id 0. Columns: doc_id, start (its
    tokens before this piece), length, doc_tokens, sequence_id, offset (position
    in the sequence, without gaps from 0) and tokens (the ids as little-endian
    32-bit integers). Every token lies in exactly one piece. A sequence is padded
    at its end when used. NULL and empty texts are one token long. Every row of
    `docs` (columns doc_id and text, others ignored) is packed, whether its
    doc_id is repeated, NULL or neither. Each task packs its own rows in their
    order, so nothing is shuffled and only a task's last sequence is short.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(vocabulary.value)
        packer = Packer(sentence_ends(vocabulary.value), window)
        ids: dict[int, int | None] = {}
        base, row = TaskContext.get().partitionId() << 32, 0

        def packed(rows: np.ndarray, tokens: np.ndarray, lengths: np.ndarray, last: bool = False) -> pa.RecordBatch:
            (doc, start, length, whole, sequence, offset, begin), stream = packer.add(rows, tokens, lengths, last)
            out = pa.RecordBatch.from_arrays(
                [pa.array([ids[r] for r in doc.tolist()], pa.int64()), pa.array(start), pa.array(length), pa.array(whole),
                 pa.array(sequence + base), pa.array(offset),
                 pa.array([stream[a:a + n].astype("<u4").tobytes() for a, n in zip(begin, length)], pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"])
            open_rows = set(packer.docs[0].tolist())
            for r in [r for r in ids if r not in open_rows]:
                del ids[r]
            return out

        for batch in batches:
            names, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            for first, tokens, offsets in encoder.encode(texts):
                lengths = np.diff(offsets) + 1
                rows = np.arange(row, row + len(lengths))
                row += len(lengths)
                ids.update(zip(rows.tolist(), names[first:first + len(lengths)]))
                yield packed(rows, np.insert(tokens, offsets[1:], 0), lengths)
        none = np.zeros(0, np.int64)
        yield packed(none, none, none, last=True)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with a checksum of each piece in place of its tokens."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
