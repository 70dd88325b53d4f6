"""Token files against the tokenizer itself, on made-up texts with odd characters and white space."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from mirrorflow.llm import byte_tokens, token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SIGNS = [" ", " ", "  ", "\n", "\t", "\r\n", "a", "Be", "é", "ß", "×", "9", "12", ",", ".", "'", "'s", "'ll", "!", "😀", "日本",
         " ", "\x85", "\x1c", "<|endoftext|>", "-", "½", "̈", "\0"]


def plain_ids(texts):
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = True
    return [[*e.ids, 2] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_units_give_the_ids_of_whole_texts():
    r = random.Random(3)
    texts = ["".join(r.choices(SIGNS, k=r.randrange(14))) for _ in range(20_000)] + [None, "", "x" * 5_000, " " * 3_000]
    found = []
    for _, offsets, ids in byte_tokens.byte_tokenizer(PATH).encode(pa.array(texts), 2):
        found += [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])]
    assert found == plain_ids(texts)


def test_blocks_hold_ranks_of_every_width():
    r = np.random.default_rng(1)
    many = np.r_[np.arange(70_000), np.zeros(300, int), r.integers(0, 70_000, 1_001)]
    blocks = [(np.array([5, 9]), np.array([0, len(many)]), many), (np.array([7]), np.array([1]), np.array([4_000_000]))]
    data = b"".join(token_files.encode_block(*b) for b in blocks)
    for want, found in zip(blocks, token_files.read_blocks(pa.BufferReader(data)), strict=True):
        assert all(a.tolist() == b.tolist() for a, b in zip(want, found))
    assert token_files.count_ids(pa.BufferReader(data)) == len(many) + 1


def test_documents_come_back_in_order(spark, tmp_path):
    r = random.Random(4)
    texts = {k * 7 % 301: "".join(r.choices(SIGNS, k=r.randrange(40))) for k in range(301)} | {17: None, 18: "", 19: "word " * 40_000}
    rows = [(i, t, "clash") for i, t in texts.items()] + [(17, None, "clash"), (None, "no id", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string").repartition(5)
    token_files.write_token_files(docs, str(tmp_path / "files"), PATH)
    found = token_files.read_token_files(spark, str(tmp_path / "files")).orderBy("start").collect()
    assert [x.doc_id for x in found] == [None, *sorted([*texts, 17])]
    want = dict(zip(texts, plain_ids(texts.values()))) | {None: plain_ids(["no id"])[0]}
    start = 0
    for x in found:
        assert (x.start, x.n_tokens, np.frombuffer(x.ids, "<u4").tolist()) == (start, len(want[x.doc_id]), want[x.doc_id])
        start += x.n_tokens
    token_files.write_token_files(docs.limit(0), str(tmp_path / "none"), PATH)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
