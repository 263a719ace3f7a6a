"""Encoding, decoding and packing against the tokenizers library."""

import itertools
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendspark.llm.bpe import default_tokenizer, round_trip
from lendspark.llm.packing import best_cuts, pack_documents

PIECES = ["'s", "'re", "'", "'ll", " ", "  ", "\n", "\t", "a", "The", "é", "中文", "12", "½", "!", "...", "<|endoftext|>", "<|",
          "　", "😀", "\x1c", "\x85", "'S", "क", "​", "aaaa", "=====", "word. "]


def made_up_texts():
    """Random joins of pieces that word splitting treats differently, and odd rows."""
    rng = random.Random(1)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(1, 40))) for _ in range(600)]
    return [*texts, None, "", " ", "a" * 5000, " " * 3000, "one sentence. " * 2000, "<|endoftext|>"]


def test_ids_and_text_equal_the_library(spark):
    texts, library = made_up_texts(), Tokenizer.from_file(default_tokenizer())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit(1))
    rows = {r.doc_id: r for r in round_trip(docs, default_tokenizer()).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].ids == ids and rows[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_pieces_rebuild_every_document(spark):
    texts, library = made_up_texts(), Tokenizer.from_file(default_tokenizer())
    docs = spark.createDataFrame([*enumerate(texts), (None, "no id")], "doc_id long, text string").repartition(3)
    pieces = pack_documents(docs, default_tokenizer(), window=256).collect()
    tokens, sequences = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.start):
        ids = np.frombuffer(p.tokens, "<u4").tolist()
        assert len(ids) == p.length and p.start == len(tokens[p.doc_id])
        tokens[p.doc_id] += ids
        sequences[p.sequence_id].append((p.offset, p.length))
    for i, text in [*enumerate(texts), (None, "no id")]:
        assert tokens[i] == [*library.encode(text or "", add_special_tokens=False).ids, 0]
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert sum(map(len, tokens.values())) > 0.95 * 256 * len(sequences)
    assert pack_documents(docs.limit(0), default_tokenizer()).count() == 0


def test_cuts_are_the_cheapest():
    rng = random.Random(2)
    for _ in range(200):
        places = np.cumsum([rng.randint(1, 5) for _ in range(rng.randint(1, 9))])
        penalties = np.array([rng.choice([0, 1, 3]) for _ in places])

        def cost(chosen):
            at = [0, *(int(places[i]) for i in chosen)]
            gaps = [b - a for a, b in zip(at, at[1:])]
            return sum(8 - g + int(penalties[i]) for g, i in zip(gaps, chosen)) if max(gaps) <= 8 else float("inf")

        last = len(places) - 1
        every = [cost([*c, last]) for n in range(last + 1) for c in itertools.combinations(range(last), n)]
        cuts = best_cuts(places, penalties, 8)
        assert cost([places.tolist().index(c) for c in cuts]) == min(every)
