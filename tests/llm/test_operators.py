"""Each operator against brute force or a round trip on small made-up rows, odd ones included."""

from __future__ import annotations

import itertools
import os
import random
import re
from importlib.resources import files as package_files

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mirrorflow.llm import embeddings, exact_dedup, jaccard, language, licenses, packing, personal_data, segmentation, tokens
from mirrorflow.llm import token_counts, toxicity
from mirrorflow.session import new_work_dir

SCHEMA = "doc_id long, text string, lang string, id string, key int"


def words(n, seed, start="w"):
    r = random.Random(seed)
    return [f"{start}{r.randrange(500)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies, near copies, odd white space, nulls, blanks, one long text."""
    base = words(200, 1)
    near = [*base[:100], "changed", *base[101:]]
    far = [*base[:60], *words(140, 2)]
    return {
        1: " ".join(base), 2: "\t".join(base).upper(), 3: " ".join(near), 4: " ".join(far), 5: None, 6: "", 7: " \n ",
        8: "one two", 9: "one  two", 10: "one two three", 11: "!!! 123 ???", 12: " ".join(words(30_000, 3)),
        13: "Mail bob@example.com, call +49 (30) 123-4567 or 10.0.0.1; card 4111 1111 1111 1111.", 14: "x" * 50_000,
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The documents, one of them twice, with columns named like the operators' own."""
    rows = [(i, t, "en", "clash", 1) for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def groups(ids, linked):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_jaccard_components_equal_all_pairs(docs, texts, empty):
    sets = {i: shingles(t) for i, t in texts.items()}
    linked = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = groups(sets, linked)
    rows = jaccard.jaccard_components(docs).collect()
    assert len(rows) == len(texts) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), want[i]) for i in sets}
    assert want[3] == 1 and want[4] == 4
    assert jaccard.jaccard_components(empty).count() == 0


def test_tree_skips_known_groups_but_loses_no_component():
    r = np.random.default_rng(4)
    core = r.integers(0, 2**63, 150).astype(np.uint64)
    sets = []
    for k in range(300):
        own = core.copy()
        own[r.choice(150, 6, replace=False)] = r.integers(0, 2**63, 6)
        sets.append(np.unique(own if k % 3 else r.integers(0, 2**63, 150).astype(np.uint64)))
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sets = [sets[k] for k in order]

    def same(i, j):
        both = len(np.intersect1d(sets[i], sets[j]))
        return 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both)

    found = jaccard.tree_links(sizes[order], np.stack([jaccard.bitmap(s) for s in sets]), 80, same)
    every = [(i, j) for i, j in itertools.combinations(range(300), 2) if same(i, j)]
    assert groups(range(300), found) == groups(range(300), every)
    assert len(found) < 300 < len(every)


def test_exact_copies_and_a_second_batch(spark, docs, texts, empty):
    index = exact_dedup.DigestIndex(spark, new_work_dir(spark, "test_index"), buckets=4)
    found = {r.doc_id: r for r in exact_dedup.find_copies(docs, index).collect()}
    normal = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in texts.items()}
    assert {i: r.keep_id for i, r in found.items()} == {i: min(j for j in normal if normal[j] == normal[i]) for i in normal}
    assert found[9].group_size == 2 and not found[9].kept and found[1].group_size == 2
    size = index.kept().count()
    assert exact_dedup.keep_first(docs, index).count() == size == len(set(normal.values()))
    assert index.kept().count() == size
    assert exact_dedup.keep_first(empty, index).columns == empty.columns


def test_language_spans_switch_with_the_text(spark, docs, empty):
    german, english = "der die das und nicht werden ", "the and with this that have "
    rows = [(k, (german, english)[k % 2] * 20, ("de", "en")[k % 2]) for k in range(20)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = spark.createDataFrame([(1, german * 10 + english * 30), (2, None), (3, "12 !"), (4, "Привет")], "doc_id long, text string")
    found = {r.doc_id: r for r in language.identify(mixed, model).collect()}
    assert (found[1].lang_pred, round(found[1].score, 1)) == ("en", 0.7)
    assert [tuple(s) for s in found[1].spans] == [("de", 0, 59), ("en", 60, 239)]
    assert (found[2].lang_pred, found[3].lang_pred, found[2].score) == ("und", "und", 0.0)
    assert found[4].lang_pred in ("de", "en")
    kept = language.keep_identified(docs, model)
    assert kept.columns == docs.columns
    assert {5, 6, 7, 11}.isdisjoint({r.doc_id for r in kept.collect()}) and kept.count() == docs.count() - 4
    unnamed = spark.createDataFrame([(1, german * 9, None), (2, english * 9, None), (3, german * 9, "nl"), (4, "!", None)], "doc_id long, text string, lang string")
    assert {r.doc_id: r.lang for r in language.keep_identified(unnamed, model).collect()} == {1: "de", 2: "en", 3: "nl"}
    assert language.identify(empty, language.train(empty)).count() == 0


def test_toxicity_separates_made_up_insults(spark, docs, empty):
    rows = [(k, " ".join(words(50, k) + ["grumbleface"] * (k % 4 == 0)), int(k % 4 == 0)) for k in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(labelled.where("doc_id < 300"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(labelled.where("doc_id >= 300"), model).collect()}
    assert all((s >= 0.5) == (i % 4 == 0) for i, s in scores.items())
    assert toxicity.score_toxicity(docs, model).where("score between 0 and 1").count() == docs.count()
    blank = toxicity.train(empty.selectExpr("doc_id", "text", "1 as toxic"))
    assert {r.score for r in toxicity.score_toxicity(docs, blank).collect()} == {0.5}


def test_personal_data_spans_and_redaction(docs, empty):
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert [k for k, _, _ in found[13]] == ["email", "ip", "card", "phone"]
    assert found[5] == found[6] == found[14] == []
    clean = personal_data.redact(docs)
    assert clean.columns == docs.columns
    text = {r.doc_id: r.text for r in clean.collect()}
    assert text[13] == "Mail <email>, call <phone> or <ip>; card <card>." and text[5] is None
    assert personal_data.redact(empty).count() == 0


def test_names_in_four_languages(spark):
    # names and sentences made up for the test
    texts = {
        "We met Kevin Miller today.": ["Kevin Miller"], "Dort wohnt Hans Müller.": ["Hans Müller"], "Ayer vino Juan García.": ["Juan García"],
        "Bonjour Madame Élodie Lefèvre.": ["Élodie Lefèvre"], "Dear José Núñez, hello": ["José Núñez"],
        "He left New York for the White House.": [], "The The and Public License": [], "Then Anna-Lena Özdemir spoke": ["Anna-Lena Özdemir"],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).collect()}
    assert {t: [t[s.start : s.end] for s in found[i]] for i, t in enumerate(texts)} == texts


def test_packing_keeps_every_token_once(spark, docs, texts, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.cut_documents(docs.where("doc_id != 1"), path, window=64).persist()
    packed = packing.pack(pieces, window=64).collect()
    tokenizer = Tokenizer.from_file(path)
    for i in set(texts) - {1}:
        ids = b"".join(r.ids for r in sorted((r for r in packed if r.doc_id == i), key=lambda r: r.start))
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 1]
    for _, own in itertools.groupby(sorted(packed, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        end = 0
        for r in own:
            assert r.offset == end
            end += r.length
        assert end <= 64
    assert packing.pack(packing.cut_documents(empty, path)).count() == 0


def test_pipeline_ends_with_the_token_ids(spark, docs, texts):
    from tokenizers import Tokenizer

    packed = corpus_pipeline.pack_sequences(spark, docs.where("doc_id != 1"), "").collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for i in set(texts) - {1}:
        ids = b"".join(r.ids for r in sorted((r for r in packed if r.doc_id == i), key=lambda r: r.start))
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 1]


def test_each_part_of_a_word_is_encoded_once(monkeypatch):
    tokenizer = tokens.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded, library = [], tokenizer.tokenizer

    class Recorder:
        def encode_batch_fast(self, texts, **kw):
            encoded.extend(texts)
            return library.encode_batch_fast(texts, **kw)

    tokenizer.tokenizer = Recorder()
    monkeypatch.setattr(tokens, "SLICE", 1)  # each text is a slice of its own
    texts = ["Early birds, early", "", "EARLY, birds!", "it's 12.5% \u00c9t\u00e9, e\u0301te\u0301 early...", None, "..."]
    found = [ids.tolist() for _, _, ids in tokenizer.encode(pa.array(texts), 1)]
    assert found == [[*library.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    assert len(encoded) == len(set(encoded))
    assert encoded.count("early") == 1


def test_best_fit_takes_the_tightest_window():
    assert packing.best_fit([7, 6, 4, 3, 2], 10) == ([0, 1, 1, 0, 2], [0, 0, 6, 7, 0])


def test_segmentations_differ_and_decode(docs, texts, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = segmentation.decode_segmentations(segmentation.sample_segmentations(docs, path, 3), path).collect()
    fewer = {2: 2, 5: 1, 6: 1, 7: 2}  # after a tab, "W12" has one way; at the start, "W" and two blanks have two
    for i, t in texts.items():
        own = [r for r in rows if r.doc_id == i]
        assert {r.text for r in own} == {t or ""} and all(r.restored for r in own)
        assert len({tuple(r.ids) for r in own}) == len({r.sample for r in own}) == fewer.get(i, 3)
    assert segmentation.sample_segmentations(empty, path).count() == 0


def test_segmentations_keep_white_space_and_marks(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    r = random.Random(5)
    texts = ["def f(x):\n\tif x:\n\t\treturn  1\r\n\n", "  a ", "\n", *("".join(r.choices("ab  \n\t\r▁\0é日😀\u00a0", k=12)) for _ in range(300))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = segmentation.decode_segmentations(segmentation.sample_segmentations(docs, path, 2), path).collect()
    model = SentencePieceProcessor(model_file=path)
    assert {x.doc_id for x in rows} == set(range(len(texts)))
    assert all(x.restored and x.text == texts[x.doc_id] == model.decode(x.ids) for x in rows)


def test_licences_pass_down_to_unlicensed_files(spark):
    rows = [
        ("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", "code"), ("a/b/c/COPYING", "Licensed under CC BY-NC 4.0."),
        ("a/b/c/d/y.py", None), ("a/z.py", "# Licensed under the Apache License, Version 2.0"), ("q.py", ""), (None, "text"),
    ]
    found = {r.path: (r.license, r.license_dir) for r in licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {
        "a/LICENSE": ("MIT", None), "a/b/x.py": ("MIT", "a"), "a/b/c/COPYING": ("CC-BY-NC-4.0", None),
        "a/b/c/d/y.py": ("CC-BY-NC-4.0", "a/b/c"), "a/z.py": ("Apache-2.0", None), "q.py": (None, None), None: (None, None),
    }
    assert licenses.scan_licenses(spark.createDataFrame([], "path string, text string")).count() == 0


MIT_FILE = """MIT License

Copyright (c) 2019 The authors

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
BSD_FILE = """Copyright (c) 2019, The authors
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS ``AS IS'' AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED.  IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY
OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF
SUCH DAMAGE.
"""
GNU_HEADER = """/*
 * Frob is free software: you can redistribute it and/or modify
 * it under the terms of the GNU %sGeneral Public License as published by
 * the Free Software Foundation, either version %s of the License, or
 * (at your option) any later version.
 *
 * Frob is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
 */
int main(void) { return 0; }
"""


def test_licences_of_whole_files_and_wrapped_headers(spark):
    rows = [
        ("m/LICENSE", MIT_FILE, "MIT"), ("m/x.py", "code", "MIT"), ("b/LICENSE.txt", BSD_FILE, "BSD-2-Clause"), ("b/c/x.py", None, "BSD-2-Clause"),
        ("g3.c", GNU_HEADER % ("", "3"), "GPL-3.0"), ("g2.c", GNU_HEADER % ("", "2"), "GPL-2.0"), ("l.c", GNU_HEADER % ("Lesser ", "2.1"), "LGPL-2.1"),
        ("a.c", GNU_HEADER % ("Affero ", "3"), "AGPL-3.0"), ("m.py", "".join(f"# {line}\n" for line in MIT_FILE.splitlines()) + "import os\n", "MIT"),
        ("own/LICENSE", "Copyright 2019 The authors. You may not copy or change this program without our written consent.", None),
    ]
    full = package_files("mirrorflow.llm").joinpath("license_texts")
    rows += [(f"full/{f.name}/COPYING", f.read_text("utf-8"), f.name.removesuffix(".txt")) for f in full.iterdir()]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string, want string")).collect()
    assert {r.path: r.license for r in found} == {path: want for path, _, want in rows}


def test_licences_named_late_in_a_long_line(spark):
    aside = ", with the tables, figures and drawings that several people have added to it over many years," * 3
    rows = [
        ("a/x", f"This work{aside} is licensed under the GNU General Public License, version 3. More follows.", "GPL-3.0"),
        ("b/x", f"{aside} Subject to the terms of the Mozilla Public License, v. 2.0", "MPL-2.0"),
        ("c/x", f"The program{aside} is released under the MIT License", "MIT"),
        ("d/x", "licensed " + ". . " * 50_000 + "x" * 100_000, None),
    ]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string, want string")).collect()
    assert {r.path: r.license for r in found} == {path: want for path, _, want in rows}


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_token_counts_across_blocks(spark, tmp_path, block):
    files = {"a": [5, 5, 0, 0, 7, 7, 7, 7, 7, 7, 7, 0, 3], "b": [0], "c": [9, 9], "d": []}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    rows = token_counts.count_document_tokens(spark, str(tmp_path), 0, block_tokens=block).collect()
    found = {(r.file[-1], r.document): (r.start, r.tokens, r.closed) for r in rows}
    assert found == {
        ("a", 0): (0, 2, True), ("a", 1): (3, 0, True), ("a", 2): (4, 7, True), ("a", 3): (12, 1, False),
        ("b", 0): (0, 0, True), ("c", 0): (0, 2, False),
    }


def test_similar_vectors_equal_all_pairs(spark):
    r = np.random.default_rng(7)
    centres = r.normal(size=(40, 16))
    rows = [(k, (centres[k % 40] + 0.12 * r.normal(size=16)).tolist(), k % 2) for k in range(600)]
    rows += [(600, rows[0][1], 0), (601, None, 0), (602, [0.0] * 16, 0), (603, [float("nan")] * 16, 0), (604, rows[0][1], None), (605, [], 1)]
    found = {x.vec_id: x for x in embeddings.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    good = [(i, np.float32(v).astype(float), lab) for i, v, lab in rows if i <= 600]
    unit = np.stack([v / np.linalg.norm(v) for _, v, _ in good])
    label = np.array([lab for *_, lab in good])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :])
    np.fill_diagonal(near, False)
    assert sum(found[i].n_links for i in range(601)) >= 0.98 * near.sum()
    want = groups(range(601), np.argwhere(np.triu(near)).tolist())
    assert {i: found[i].component_id for i in range(601)} == want
    assert all(found[i].n_links == 0 and found[i].kept for i in range(601, 606))


def test_similar_vectors_across_shards(spark):
    """One label of several shards, with pairs, chains and a dense group; another label that repeats its vectors."""
    r = np.random.default_rng(11)
    wide = r.normal(size=(9000, 16))
    wide[4000:6000] = wide[:2000] + 0.2 * r.normal(size=(2000, 16))
    wide[8000:] = wide[0] + 0.15 * r.normal(size=(1000, 16))
    rows = [(k, v.tolist(), 1, "x") for k, v in enumerate(wide)] + [(9000 + k, wide[k].tolist(), 2, "x") for k in range(0, 9000, 900)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, id string").withColumn("group", F.lit(0))
    found = embeddings.similar_vectors(table, shard_bytes=3_500_000).orderBy("vec_id").toPandas()
    unit = wide / np.linalg.norm(wide, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.93
    np.fill_diagonal(near, False)
    right = found.n_links[:9000].to_numpy() == near.sum(axis=1)
    assert right.mean() > 0.995 and (found.n_links[:9000] <= near.sum(axis=1)).all()
    a, b = np.nonzero(near)
    want, last = np.arange(9000), None
    while last is None or (want != last).any():
        last = want.copy()
        np.minimum.at(want, a, last[b])
    assert (found.component_id[:9000] == want).mean() > 0.995


def test_similar_vectors_of_an_empty_table(spark):
    assert embeddings.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_base_spans_equal_the_plain_patterns():
    kinds = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, span):
        digits = re.sub("[^0-9]", "", span)
        if kind == "ip":
            return all(int(p) < 256 for p in span.split("."))
        if kind == "card":
            doubled = sum(sum(map(int, str(int(d) * (1 + k % 2)))) for k, d in enumerate(reversed(digits)))
            return 13 <= len(digits) <= 19 and doubled % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    r = random.Random(5)
    for _ in range(20_000):
        text = "".join(r.choice(["a", "b.c", "@", ".", "-", " ", "+", "(", "1", "4", "0", "255", "4111 1111", "10.0.0"]) for _ in range(r.randrange(18)))
        want = [(k, m.start(), m.end()) for k, p in kinds.items() for m in re.finditer(p, text) if valid(k, m[0])]
        assert personal_data.base_spans(text) == want, text


def test_candidates_without_support_count_against_their_kind(spark):
    # names and sentences made up for the test
    texts = ["Then Karl Weber spoke.", *["We saw Green Hills again."] * 400, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.candidates(docs)
    assert found.where("size(_others) > 0 or size(_spans) > 0").count() == 401
    kept = {r.doc_id: len(r.spans) for r in personal_data.find_personal_data(docs).collect()}
    assert kept[0] == 1 and sum(kept.values()) == 1 and len(kept) == 402


def test_lattice_gives_the_ids_of_many_edges_at_once():
    lattice = object.__new__(segmentation.Lattice)
    lattice.piece = np.array([7, -1 - ord("\n"), -1 - ord("\u00e9"), 9, -1 - ord("\U0001f600")])
    ids, sizes = lattice.ids(np.array([3, 1, 0, 4, 2]), 100)
    assert sizes.tolist() == [1, 1, 1, 4, 2]
    assert ids.tolist() == [9, 110, 7, *[100 + b for b in "\U0001f600\u00e9".encode()]]
