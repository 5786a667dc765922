import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortlens.llm import packing
from cohortlens.llm.packing import pack, plan
from cohortlens.llm.tokens import default_tokenizer

SCHEMA = "doc_id long, text string, length string, part double"


@pytest.mark.parametrize("limit", [2_000_000, 0])
def test_pieces_give_back_every_text_without_gaps(spark, monkeypatch, limit):
    monkeypatch.setattr(packing, "MAX_BROADCAST_COUNTS", limit)
    rng = random.Random(5)
    words = ["été", "the", "of", "<|endoftext|>", "quality", "\n\n", "1234", "naïve"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.choice([1, 5, 40, 63, 64, 65, 300]))) for _ in range(80)]
    texts += [None, "", texts[0], texts[0], "x" * 50_000]
    docs = spark.createDataFrame([(i, t, "a", None) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    found = pack(docs, capacity=64).collect()

    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokenizer.encode_special_tokens = True
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in found:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
        assert r.length == len(r.ids) <= 64
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
    for i, text in enumerate(texts):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert [t for r in pieces for t in r.ids] == expected
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:n]) for n in range(len(pieces))]
        assert all(r.length == 64 for r in pieces[1:])
    for rows in by_sequence.values():
        end = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 64
    assert len(by_sequence) <= sum(r.length for r in found) / 64 * 1.05 + 1


def test_plan_matches_best_fit_over_single_pieces():
    rng = random.Random(2)
    for _ in range(30):
        lengths = [rng.randint(1, 50) for _ in range(rng.randint(1, 400))]
        rooms = []
        for length in sorted(lengths, reverse=True):
            fits = [r for r in rooms if r >= length]
            rooms.remove(min(fits)) if fits else None
            rooms.append((min(fits) if fits else 50) - length)
        used = Counter()
        for length, _, count, sequence, offset in plan(Counter(lengths), 50):
            for i in range(count):
                used[sequence + i] += length
        assert len(used) == len(rooms) and sum(used.values()) == sum(lengths)


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], SCHEMA)).collect() == []
