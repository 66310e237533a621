"""Packing plans against the best possible, and the pieces of small tables."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from bazaar.llm.packing import Plan, best_fit, pack, pieces, reduce

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_plans_place_every_piece_and_come_near_the_bound():
    rng = random.Random(6)
    for _ in range(60):
        capacity = rng.choice((10, 64, 301))
        lengths = [rng.randrange(1, capacity + 1) for _ in range(rng.randrange(1, 400))]
        plan = Plan(Counter(lengths), capacity)
        reduce(plan)
        best_fit(plan)
        used, done = defaultdict(list), Counter()
        for length, end, sequence, offset in plan.rows:
            for i in range(end - done[length]):
                used[sequence + i].append((offset, length))
            done[length] = end
        assert done == Counter(lengths) and set(used) == set(range(plan.sequences))
        for held in used.values():
            at = 0
            for offset, length in sorted(held):
                assert offset == at
                at += length
            assert at <= capacity
        bound = max(-(-sum(lengths) // capacity), sum(n > capacity / 2 for n in lengths))
        assert plan.sequences <= bound * 1.06 + 1


def test_pieces_hold_the_ids_of_whole_texts(spark):
    texts = ["Été, it's  two\n\nlines \n x.\ny", None, "", "word " * 30_000, " lead", "same", "same", "<|endoftext|>", "one <|endoftext|> two<|endoftext|>\nthree"] + ["some text here"] * 200
    rows = list(enumerate(texts)) + [(None, "no id"), (3, "repeated id")]
    with open(TOKENIZER) as f:
        definition = f.read()
    plain = Tokenizer.from_str(definition)
    got = pack(pieces(spark.createDataFrame(rows, "doc_id long, text string"), definition, 64), 64).collect()
    want = Counter()
    for doc, text in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        first = (len(ids) - 1) % 64 + 1
        cuts = [0, *range(first, len(ids) + 1, 64)]
        want.update((doc, i, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for i, (a, b) in enumerate(zip(cuts, cuts[1:])))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    held = defaultdict(list)
    for r in got:
        held[r.sequence_id].append((r.offset, r.length))
    for rows in held.values():
        at = 0
        for offset, length in sorted(rows):
            assert offset == at
            at += length
        assert at <= 64


def test_no_documents(spark):
    with open(TOKENIZER) as f:
        assert pack(pieces(spark.createDataFrame([], "doc_id long, text string"), f.read())).count() == 0
