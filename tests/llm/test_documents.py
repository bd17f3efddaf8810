"""Document operators against brute-force versions on small made-up texts."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import tiktoken
import tokenizers
from pyspark.sql import functions as F

from fundlens.llm import bpe, jaccard, licenses, lines, packing, quality, repeats
from fundlens.llm.batches import map_in_small_frames
from fundlens.llm.membership import possible_members

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def odd_texts(seed: int, count: int = 60) -> list:
    """Made-up texts: copies, near copies, shared passages, nulls and empty rows."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice("abcdeéß") for _ in range(rnd.randint(1, 7)))
    passage = " ".join(word() for _ in range(90))
    base = [word() for _ in range(200)]
    texts = [None, "", " ", "one", "one two", "ONE two", "a" * 1500, "é" * 700]
    while len(texts) < count:
        kind = rnd.randrange(5)
        own = [word() for _ in range(rnd.randint(3, 150))]
        if kind == 0:
            near = list(base)
            for _ in range(rnd.randint(0, 4)):
                near[rnd.randrange(len(near))] = word()
            texts.append(" ".join(near))
        elif kind == 1:
            texts.append(" ".join(own) + "\n" + passage + "\n" + " ".join(own[:20]))
        elif kind == 2:
            texts.append(texts[rnd.randrange(len(texts))])
        else:
            texts.append(" ".join(own))
    return list(enumerate(texts))


@pytest.mark.parametrize("percent", [90, 70])
def test_jaccard_components_match_all_pairs(make_documents, percent):
    rows = odd_texts(1)
    sets = {}
    for i, text in rows:
        words = [w.decode() for w in re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())]
        sets[i] = {tuple(words[j:j + 3]) for j in range(max(1, len(words) - 2))} if words else set()
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    found = jaccard.jaccard_components(make_documents(rows), 3, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), root[i]) for i in sets}
    assert len(set(root.values())) < len(root)


def test_block_product_matches_plain_sets():
    rng = np.random.default_rng(1)
    spread = np.uint64(0x9E3779B97F4A7C15)
    right = np.unique(rng.integers(1, 400, 300).astype(np.uint64) * spread)
    block = [np.unique(np.append(rng.choice(right, size), rng.integers(400, 900, size // 20 + 1).astype(np.uint64) * spread))
             for size in (1, 5, 300, 500, 900, 2000)] + [right, right[:1], right[1:]]
    sets, other = [set(grams.tolist()) for grams in block], set(right.tolist())
    for percent in (50, 80, 90, 100):
        expected = [100 * len(grams & other) >= percent * len(grams | other) for grams in sets]
        assert jaccard.similar_rows(block, right, percent).tolist() == expected


def test_parity_sketches_never_overstate_a_difference():
    rnd = np.random.default_rng(3)
    for size in (1, 40, 3000):
        x, y = (np.unique(rnd.integers(0, 1 << 63, size, np.uint64) << np.uint64(1)) for _ in range(2))
        y = np.unique(np.concatenate([x[:size * 9 // 10], y[:size // 5]]))
        bits = np.bitwise_count(jaccard.parity_sketch(x) ^ jaccard.parity_sketch(y)).sum()
        assert bits <= len(np.setxor1d(x, y))
    assert not jaccard.parity_sketch(np.empty(0, np.uint64)).any()


def test_texts_are_only_fetched_for_pairs_that_may_be_similar(make_documents, monkeypatch):
    """Texts that share whole passages meet in many blocks, but too few of their words agree."""
    passages = [" ".join(f"p{i}w{k}" for k in range(20)) for i in range(7)]
    rows = list(enumerate(" ".join(parts) for parts in itertools.combinations(passages, 4)))
    compared, links = [], jaccard._links
    monkeypatch.setattr(jaccard, "_links", lambda pairs, *rest: compared.append(pairs.count()) or links(pairs, *rest))
    found = jaccard.jaccard_components(make_documents(rows), 3, 90).collect()
    assert compared == [0, 0] and all(r["component_id"] == r["doc_id"] for r in found)



def test_long_texts_that_differ_are_not_fetched(make_documents, monkeypatch):
    """Long texts share many rare words; their wide sketches tell that too much differs."""
    shared = [f"s{k}" for k in range(2400)]
    rows = [(i, " ".join(shared + [f"d{i}w{k}" for k in range(240)])) for i in range(4)]
    compared, links = [], jaccard._links
    monkeypatch.setattr(jaccard, "_links", lambda pairs, *rest: compared.append(pairs.count()) or links(pairs, *rest))
    found = jaccard.jaccard_components(make_documents(rows), 3, 90).collect()
    assert compared == [0, 0] and all(r["component_id"] == r["doc_id"] for r in found)


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("per_range", [300, 500_000])
def test_repeats_match_a_count_of_all_substrings(make_documents, monkeypatch, keep_first, per_range):
    monkeypatch.setattr(repeats, "SUFFIXES", per_range)
    rows, size = odd_texts(2), 400
    texts = {i: (t or "").encode() for i, t in rows}
    seen = Counter(t[j:j + size] for t in texts.values() for j in range(len(t) - size + 1))
    expected, earlier = {}, set()
    for i, text in texts.items():
        gone = bytearray(len(text))
        for j in range(len(text) - size + 1):
            part = text[j:j + size]
            if part in earlier if keep_first else seen[part] > 1:
                gone[j:j + size] = b"\1" * size
            earlier.add(part)
        expected[i] = (bytes(b for b, g in zip(text, gone) if not g), sum(gone), len(re.findall(b"\1+", gone)))
    found = repeats.remove_repeats(make_documents(rows), size, keep_first).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in found} == expected


def test_only_texts_with_a_possible_repeat_are_searched(make_documents, monkeypatch):
    """A passage shorter than the wanted length shares grams, but its texts needn't be looked at again."""
    word = lambda i, k: f"{i * 7919 + k * 104729:x} "
    shared = "".join(word(99, k) for k in range(20))  # more than a gram, less than half of the other bytes beside it
    rows = [(i, "".join(word(i, k) for k in range(200)) + shared + "".join(word(i, k) for k in range(200, 400))) for i in range(6)]
    searched, places = [], repeats._repeated_places
    monkeypatch.setattr(repeats, "_repeated_places", lambda docs, classes, *rest: searched.append(classes.count()) or places(
        docs, classes, *rest))
    found = repeats.remove_repeats(make_documents(rows), 400, False).collect()
    assert searched == [0] and [r.n_removed for r in found] == [0] * 6


def test_places_survive_packing():
    places = np.array([0, 3, 4, 70_000, 5_000_000], np.uint32)
    assert repeats.unpack_places(repeats.pack_places(places)).tolist() == places.tolist()


def test_possible_members_miss_no_key(spark):
    keys = spark.range(-500, 500).select(F.xxhash64("id").alias("key"))
    rows = spark.range(-500, 20_000).select("id", F.xxhash64("id").alias("key"))
    found = {r.id for r in rows.filter(possible_members(keys)(F.col("key"))).collect()}
    assert found >= set(range(-500, 500)) and len(found) < 3000


def test_lines_match_a_plain_count(make_documents):
    shared = "A line of this text that many documents share, é"
    rows = [(i, f"own {i}\n {shared.upper() if i % 2 else shared}\t\nshort\n{shared}") for i in range(7)]
    rows += [(7, None), (8, ""), (9, "x" * 39), (None, shared)]
    key = lambda x: x.strip(lines.SPACE).encode().lower()
    holders = {}
    for i, text in rows:
        for line in {key(x) for x in (text or "").split("\n") if len(x.strip(lines.SPACE)) >= 40}:
            holders.setdefault(line, []).append(i)
    expected = {}
    for i, text in rows:
        every = (text or "").split("\n")
        kept = [x for x in every if len(holders.get(key(x), ())) < 5 or i == max(h for h in holders[key(x)] if h is not None)]
        expected[i] = ("\n".join(kept), len(every), len(every) - len(kept))
    found = lines.dedup_lines(make_documents(rows)).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found} == expected


def test_line_references_are_reversible(make_documents):
    old, new = make_documents([(1, "x" * 50), (2, "y" * 50)]), make_documents([(3, "x" * 50)])
    before = lines.line_references(old)
    after = lines.update_references(lines.update_references(before, inserted=new), deleted=new)
    assert sorted(map(tuple, after.collect())) == sorted(map(tuple, before.collect()))


def test_cuckoo_filter_forgets_only_deleted_keys():
    keys = np.frombuffer(b"".join(hashlib.md5(bytes([i % 256, i // 256])).digest() for i in range(3000)), np.uint8).reshape(-1, 16)
    made = lines.CuckooFilter.build(keys)
    assert made.contains(keys).all()
    made.delete(keys[:1500])
    assert made.contains(keys[1500:]).all() and made.contains(keys[:1500]).mean() < 0.01


def test_small_cuckoo_filters_grow_until_all_keys_fit():
    rng = np.random.default_rng(1)
    for count in list(range(1, 16)) * 100:
        keys = rng.integers(0, 256, (count, 16), dtype=np.uint8)
        assert lines.CuckooFilter.build(keys).contains(keys).all()


def test_bpe_matches_the_public_encoder():
    encoder = bpe.encoder(RANKS)
    public = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    for _, text in odd_texts(3) + [(0, "It's 123  \n\n x y <|endoftext|> " + "=-" * 300 + " " * 300 + "漢字🙂")]:
        ids = encoder.encode(text or "")
        assert ids == public.encode_ordinary(text or "")
        assert encoder.decode(ids) == (text or "").encode()


def test_bpe_reencodes_only_the_changed_end():
    encoder = bpe.encoder(RANKS)
    last = encoder.extend(b"international", [], 0)
    assert encoder.read(encoder.extend(b"internationalisation", last, 13)) == encoder.merge(b"internationalisation")
    assert encoder.read(encoder.extend(b"internal", last, 6)) == encoder.merge(b"internal")


def test_packing_keeps_every_token_and_fills_sequences(make_documents):
    rows = odd_texts(4, 200) + [(None, "no id"), (500, "word " * 5000)]
    found = packing.pack_documents(make_documents(rows)).toPandas()
    assert found.groupby("doc_id", dropna=False)["piece"].count().shape[0] == len(rows)
    assert (found["length"] <= 2048).all() and found["length"].min() >= 1
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == (sequence["length"].cumsum() - sequence["length"]).tolist()
        assert sequence["length"].sum() <= 2048
    assert found["sequence_id"].nunique() <= -(-found["length"].sum() // 2048) + 1


def test_packing_merges_the_emptiest_bins_of_all_tasks(spark, monkeypatch):
    monkeypatch.setattr(packing, "ITEMS_PER_TASK", 40)
    lengths = [1100] * 300 + [940] * 30 + [600] * 3
    pieces = spark.createDataFrame([(i, 0, 0, n, 0) for i, n in enumerate(lengths)], packing.PIECE)
    filled = packing.pack_pieces(pieces).groupBy("sequence_id").sum("length").toPandas()["sum(length)"]
    assert filled.sum() == sum(lengths) and filled.max() <= 2048 and len(filled) == 300


def test_packing_cuts_by_the_ids_of_the_public_tokenizer():
    public = tokenizers.Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    public.encode_special_tokens = True
    for _, text in odd_texts(5) + [(0, "x" + " " * 20_000 + "y <|endoftext|>"), (1, "!\n" * 20_000)]:
        assert packing._token_ids(text or "", RANKS) == public.encode(text or "", add_special_tokens=False).ids


def test_quality_separates_held_out_documents(spark, sf_medium):
    scored = quality.document_quality(spark, sf_medium).filter("held_out")
    rows = scored.join(spark.read.parquet(f"{sf_medium}/labels.parquet"), "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows) > 20


def test_license_places_labels_and_expressions():
    words, places, first, last, base, labels, *_ = licenses.scan_text("The MIT-License, cc by CC-BY; é mit licenses")
    assert (words, places, first, last, base) == (10, 3, 1, 5, "cc-by,mit")
    found = licenses.scan_text("x\n// SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND Apache-2.0\ny")
    assert found[5] == "apache-2.0,gpl-2.0-only,mit" and found[8] is True
    assert licenses.parse_expression("MIT OR (") is None and licenses.scan_text(None)[:4] == (0, 0, None, None)


@pytest.mark.parametrize("line, labels", [
    ("<!-- SPDX-License-Identifier: MIT -->", "mit"), ("SPDX-License-Identifier: MIT - see LICENSE", "mit"),
    ("(SPDX-License-Identifier: Apache-2.0 OR MIT).", "apache-2.0,mit"), ("/* SPDX-License-Identifier: GPL-2.0+ */", "gpl-2.0+"),
    ("SPDX-License-Identifier: MIT.", "mit"), ("SPDX-License-Identifier: (MIT", ""), ("BSD 3-Clause License", "bsd-3-clause")])
def test_declared_licenses_in_comments_and_sentences(line, labels):
    assert licenses.scan_text(line)[5] == labels


def test_license_scan_matches_a_plain_search(make_documents):
    rnd = random.Random(6)
    parts = ["GNU", "general", "public", "license", "apache", "cc", "by", "mit", "MIT license", "é", "x1", "0"]
    rows = [(i, rnd.choice([" ", "-", ", ", "\n"]).join(rnd.choices(parts, k=rnd.randint(0, 60)))) for i in range(300)] + [(None, None)]
    expected = []
    for i, text in rows:
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
        hits = [(at, label) for phrase, label in licenses.PHRASES.items() for at in range(len(words))
                if words[at:at + phrase.count(" ") + 1] == phrase.encode().split()]
        places = [at for at, _ in hits]
        expected.append((i, len(words), len(hits), min(places, default=None), max(places, default=None),
                         ",".join(sorted({label for _, label in hits}))))
    found = licenses.scan_licenses(make_documents(rows)).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels").collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_empty_tables(make_documents):
    none = make_documents([])
    for operator in (jaccard.jaccard_components, repeats.remove_repeats, lines.dedup_lines, packing.pack_documents,
                     licenses.scan_licenses):
        assert operator(none).count() == 0


def test_possible_members_needs_no_job_for_each_partition(spark):
    settings = {"spark.sql.shuffle.partitions": "60", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        spark.sparkContext.setJobGroup("members", "bit table of 100 keys")
        held = possible_members(spark.range(100))
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("members")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for name, value in before.items():
            spark.conf.set(name, value)
    assert spark.range(100).filter(held(F.col("id"))).count() == 100
    assert len(jobs) < 30


def test_texts_become_python_strings_a_few_at_a_time(spark):
    def sizes(frames):
        for frame in frames:
            yield pd.DataFrame({"rows": [len(frame)], "first": frame["id"].iloc[:1]})

    found = map_in_small_frames(spark.range(0, 1201, 1, 1), sizes, pa.schema([("rows", pa.int64()), ("first", pa.int64())])).collect()
    assert [tuple(row) for row in found] == [(500, 0), (500, 500), (201, 1000)]


def test_repeats_are_cut_in_the_right_rows_of_a_large_batch(spark):
    passage = "".join(chr(97 + i * i % 23) + str(i) for i in range(30))
    texts = {i: f"{i}" + passage * (i in (3, 1100)) if i % 7 else None for i in range(1200)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(1)
    kept = {row["doc_id"]: row["text"] for row in repeats.remove_repeats(rows, length=50).collect()}
    assert kept == {i: f"{i}" + passage * (i == 3) if i % 7 else "" for i in texts}
