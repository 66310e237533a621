"""Round trips of the coder and of whole files."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from bazaar.llm.token_files import LANES, ROWS, Coder, read_summaries, write_tokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_blocks_decode_whole_and_from_checkpoints():
    rng = np.random.default_rng(1)
    for n in (0, 1, LANES, LANES + 1, LANES * ROWS * 2 + 77):
        ids = np.minimum(rng.zipf(1.3, n), 49_000).astype(np.uint32)
        known, counts = np.unique(np.r_[ids, [5, 48_999]], return_counts=True)
        coder = Coder(known, counts)
        block = coder.encode(ids)
        assert (coder.decode(n, *block) == ids).all()
        parts = [coder.decode(n, *block, part=p) for p in range(-(-n // (LANES * ROWS)))]
        assert (np.concatenate([*parts, np.zeros(0, np.uint32)])[:n] == ids).all()


def test_files_give_back_every_document(spark, tmp_path):
    texts = ["One two, three", None, "", "word " * 40_000, "Été 12", "One two, three"] + [f"number {i}" for i in range(200)]
    rows = [(7 * i % 1009, t) for i, t in enumerate(texts)]
    with open(TOKENIZER) as f:
        definition = f.read()
    write_tokens(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), definition, str(tmp_path / "a"))
    plain, start, want = Tokenizer.from_str(definition), 0, []
    for doc, text in sorted(rows):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((doc, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in read_summaries(spark, str(tmp_path / "a")).collect()) == want
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), definition, str(tmp_path / "b"))
    assert read_summaries(spark, str(tmp_path / "b")).count() == 0
