"""The corpus tools against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

import corpus_pipeline
from logtide.llm import (
    exact_copies, language, licenses, near_copies, packing, quality, shards, token_counts, word_bpe,
)
from logtide.llm.components import components
from tests.conftest import plan_text

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def prose(seed: int, words: int, syllables: str = "ka lo mi tu re sa ni vo") -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(syllables.split(), k=pick.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def empty(make_docs):
    return make_docs([])


def test_exact_copies_match_brute_force(odd_docs):
    groups = defaultdict(list)
    for row in odd_docs.collect():
        folded = re.sub(r"[\x20\x09-\x0d]+", " ", row.text or "")
        groups[hashlib.sha256(folded.encode()).hexdigest()].append(row.doc_id)
    expected = []
    for sha, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        expected += [(i, keep, len(ids), i == keep, sha) for i in ids]
    found = [tuple(r) for r in exact_copies.exact_copies(odd_docs).collect()]
    assert Counter(found) == Counter(expected)
    kept = exact_copies.drop_exact_copies(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == len(groups)
    assert {r.doc_id for r in kept.collect()} == {keep for _, keep, _, _, _ in expected}


def test_bloom_filter_has_no_false_negatives(spark):
    hashes = spark.range(3000).select(F.sha2((F.col("id") % 2000).cast("string"), 256).alias("h"))
    test = exact_copies.may_repeat(spark, hashes)
    found = hashes.groupBy("h").agg(F.count("*").alias("n"), F.first(test(F.col("h"))).alias("suspect")).collect()
    assert all(r.suspect for r in found if r.n > 1)
    assert sum(r.suspect for r in found if r.n == 1) < 100


def test_near_copies_match_brute_force(make_docs, odd_docs):
    base = prose(1, 600).split()
    texts = [" ".join(w if k % 599 != n or n == 0 else "changed" for k, w in enumerate(base)) for n in range(30)]
    docs = odd_docs.union(make_docs([(100 + n, t) for n, t in enumerate(texts + [prose(s, 80) for s in range(2, 40)])]))
    prints = []
    for row in docs.collect():
        words = (row.text or "").encode().lower().split()
        hashes = [xxh64_intdigest(b" ".join(words[k : k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        prints.append((row.doc_id, sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))))
    group = {p: p for _, p in prints}
    for a in group:
        for b in group:
            if (a ^ b).bit_count() <= 3:
                old, new = group[a], group[b]
                group = {p: new if g == old else g for p, g in group.items()}
    smallest = {g: min((i for i, p in prints if group[p] == g and i is not None), default=None) for g in group.values()}
    expected = [(i, f"{p:016x}", smallest[group[p]]) for i, p in prints]
    assert len(set(group.values())) < len(group) - 5  # copies with differing fingerprints are among them
    assert Counter(tuple(r) for r in near_copies.near_copies(docs).collect()) == Counter(expected)


def test_every_three_bit_change_shares_a_key():
    pick = np.random.default_rng(3)
    prints = pick.integers(-(2**63), 2**63, 300)
    for flips in (1, 2, 3):
        changed = [int(p) ^ int(np.bitwise_or.reduce(np.uint64(1) << pick.choice(64, flips, False).astype(np.uint64)).astype(np.int64)) for p in prints]
        keys = defaultdict(set)
        for side, values in enumerate((prints, np.array(changed))):
            for batch in near_copies._keys([pa.record_batch({"fingerprint": values})]):
                where = {int(v): k for k, v in enumerate(values)}
                for key, value in zip(batch["key"].to_pylist(), batch["fingerprint"].to_pylist()):
                    keys[where[value], side].add(key)
        assert all(keys[k, 0] & keys[k, 1] for k in range(len(prints)))


def test_hot_keys_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 10)
    prints = [sum(1 << b for b in range(n)) for n in range(60)]  # a chain, each one bit from the next
    links = near_copies._linked(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    assert {r.component for r in components(links).collect()} == {0}


def test_keys_are_not_gathered_in_one_place(spark):
    assert "Broadcast" not in plan_text(near_copies._linked(spark.range(100).withColumnRenamed("id", "fingerprint")))


def test_components_of_a_chain_and_a_star(spark):
    edges = [(n, n + 1) for n in range(1, 40)] + [(100, n) for n in range(101, 140)] + [(200, 200)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {n: 1 for n in range(1, 41)} | {n: 100 for n in range(100, 140)}


def test_shards_are_whole_and_even(odd_docs, make_docs):
    docs = odd_docs.union(make_docs([(1000 + n, prose(n, 40 + n % 50)) for n in range(400)] + [(5000 + n, "copy " * 30) for n in range(200)]))
    rows = shards.shard_by_bytes(docs, 5).collect()
    assert len(rows) == docs.count()
    by_shard, texts = defaultdict(list), defaultdict(set)
    for r in rows:
        by_shard[r.shard].append(r)
        texts[r.text_crc32, r["size"]].add(r.shard)
    assert all(sorted(r.slot for r in part) == list(range(len(part))) for part in by_shard.values())
    assert all(len(found) == 1 for found in texts.values())


def test_shard_capacity_is_the_smallest(spark):
    def fits(sizes, capacity, shards):
        used, filled = 1, 0
        for size in sizes:
            used, filled = (used, filled + size) if filled + size <= capacity else (used + 1, size)
        return used <= shards

    for seed in range(6):
        sizes = [random.Random(seed * 100 + k).randint(1, 500) for k in range(40)]
        best = next(c for c in range(max(sizes), sum(sizes) + 1) if fits(sizes, c, 7))
        row = spark.range(1).select(F.lit(sizes).cast("array<bigint>").alias("s"))
        assert row.select(shards.smallest_capacity(F.col("s"), 7)).first()[0] == best
        placed = shards.plan_shards(spark.createDataFrame(list(enumerate(sizes)), "block int, size long"), 7).collect()
        totals = Counter()
        for r in placed:
            totals[r.shard] += sizes[r.block]
        assert set(totals) == set(range(7)) and max(totals.values()) <= best


def test_encoding_equals_the_library(odd_docs, spark):
    library = Tokenizer.from_file(BPE)
    table = word_bpe.word_table(odd_docs, BPE, most=3)
    coded = odd_docs.select("text", word_bpe.encode_text(spark, BPE, table)("text").alias("ids"))
    for row in coded.withColumn("decoded", word_bpe.decode_ids(BPE)("ids")).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    both = word_bpe.encode_and_decode(odd_docs, BPE, table).select("ids", "decoded")
    assert Counter(both.collect()) == Counter(coded.select("ids", word_bpe.decode_ids(BPE)("ids")).collect())


def test_every_kind_of_word_is_encoded_as_by_the_library():
    library = Tokenizer.from_file(BPE)
    texts = [
        "Plain words, MIXED Case. ends? yes! so: it; is", "Été ÀÖØ! ß ÿ ÷ × ª º µ", "H̱a, éa É́", "don't it's 's, S's. a's.",
        "foo.. foo?! a.b a1, 12. .", "İ ΑΣ. 漢字, имя", "<|endoftext|> <|endoftext|>. x", "a b, c d",
    ]
    for text, ids in zip(texts, word_bpe.WordEncoder(BPE)(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_words_with_and_without_marks_keep_their_ids():
    words = ["Straße", "ÉTÉ,", "a", "naïve.", "ÿ", "x!", "don't", "٣", "ÀÖØ", "word"]
    library = Tokenizer.from_file(BPE)
    found = word_bpe.WordEncoder(BPE).encode_words([w.encode() for w in words])
    assert found == {w.encode(): word_bpe.pack_ids(library.encode(w, add_special_tokens=False).ids) for w in words}
    assert word_bpe.WordEncoder(BPE).encode_words([]) == {}


def test_packing_covers_each_document_once(odd_docs):
    pieces = packing.pack_documents(odd_docs.filter("doc_id is not null").dropDuplicates(["doc_id"]), BPE).collect()
    library, joined = Tokenizer.from_file(BPE), defaultdict(bytes)
    for p in sorted(pieces, key=lambda p: p.start):
        assert len(joined[p.doc_id]) == 4 * p.start and len(p.ids) == 4 * p.length and p.length in {1 << b for b in range(12)}
        joined[p.doc_id] += p.ids
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    for row in odd_docs.filter("doc_id is not null").collect():
        assert np.frombuffer(joined[row.doc_id], "<u4").tolist() == library.encode(row.text or "", add_special_tokens=False).ids + [1]


def test_section_tokens_add_up(odd_docs, make_docs):
    docs = odd_docs.filter("doc_id is not null").dropDuplicates(["doc_id"]).union(make_docs([(50, "One line.\n\n  Two lines,\nthree")]))
    found = defaultdict(int)
    rows = token_counts.section_tokens(docs, F.split("text", r"(?<=\n)(?=[\s\S])"), RANKS).collect()
    for r in rows:
        found[r.doc_id] += r.n_tokens
    encoding: tiktoken.Encoding = token_counts.load_encoding(RANKS)[0]
    assert found == {r.doc_id: len(encoding.encode_ordinary(r.text or "")) for r in docs.collect()}
    assert sum(r.n_chars for r in rows if r.doc_id == 50) == len("One line.\n\n  Two lines,\nthree")


def test_licenses_are_found_anywhere(make_docs, odd_docs):
    notices = [text for _, text in licenses.TEMPLATES]
    rows = [(n * 100 + gap, f"{prose(n, gap)} {text.upper()}\n{prose(n + 50, 20)}") for n, text in enumerate(notices, 1) for gap in range(12)]
    clean = [(9000 + n, f"the general public of the {prose(n, 100)} under the") for n in range(20)]
    found = {(r.doc_id, r.notice) for r in licenses.find_licenses(odd_docs.union(make_docs(rows + clean))).collect()}
    assert {(i, notices[i // 100 - 1]) for i, _ in rows} <= found
    assert all(i < 9000 for i, _ in found)


def test_licenses_of_one_family_are_told_apart(make_docs):
    header = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    short = "This work is licensed under the GNU {} Public License, version {}."
    texts = {
        "GPL-2.0": [header.format("program", "General", "2"), short.format("General", "2")],
        "GPL-3.0": [header.format("program", "General", "3"), short.format("General", "3")],
        "LGPL-2.1": [header.format("library", "Lesser General", "2.1"), short.format("Lesser General", "2.1")],
        "LGPL-3.0": [header.format("library", "Lesser General", "3"), short.format("Lesser General", "3")],
        "AGPL-3.0": [header.format("program", "Affero General", "3"), short.format("Affero General", "3")],
    }
    cases = [({name}, text) for name, both in texts.items() for text in both]
    cases.append(({"GPL-2.0", "LGPL-3.0"}, f"{texts['GPL-2.0'][0]}\n{prose(1, 30)}\n{texts['LGPL-3.0'][0]}"))
    docs = make_docs([(n, f"{prose(n, 20)}\n{text}\n{prose(n + 50, 20)}") for n, (_, text) in enumerate(cases)])
    found = defaultdict(set)
    for row in licenses.find_licenses(docs).collect():
        found[row.doc_id].add(row.license)
    assert found == {n: names for n, (names, _) in enumerate(cases)}


def test_quality_counts(odd_docs):
    text = "a b c a b c d\n\nx # y\nx # y\n \n \n"
    assert dict(zip(quality.COUNTS, quality.text_counts(text))) == {
        "n_words": 13, "word_chars": 13, "n_symbols": 2, "n_marks": 0, "n_upper": 0, "n_lines": 3, "n_dup_lines": 1, "n_repeat_words": 12,
    }
    assert not any(r.kept for r in quality.judge(odd_docs.filter("text is null or text = ''"), []).collect())


def test_rules_separate_labelled_texts(make_docs, spark):
    good = [(n, prose(n, 80)) for n in range(150)]
    poor = [(1000 + n, prose(n, 80).replace(" ", " # ")) for n in range(50)] + [(2000 + n, prose(n, 80).upper()) for n in range(50)]
    docs = make_docs(good + poor)
    labels = spark.createDataFrame([(i, 1) for i, _ in good[:100]] + [(i, 0) for i, _ in poor[::2]] + [(7, None)], "doc_id long, quality int")
    rules = quality.fit_rules(docs, labels)
    assert 1 <= len(rules) <= 4
    assert {r.doc_id for r in quality.drop_poor(docs, rules).collect()} == {i for i, _ in good}


def test_labelled_texts_are_counted_once(make_docs):
    texts = make_docs([(1, prose(1, 80)), (2, "short")]).withColumn("quality", F.lit(1))
    found = quality._labelled_features(texts)
    assert len(re.findall(r"^\(\d+\) ArrowEvalPython", plan_text(found), re.M)) == 1
    assert {r.doc_id: r.failed for r in found.collect()} == {1: False, 2: True}


def test_language_of_held_out_texts(make_docs, odd_docs):
    sounds = {"aa": "ka lo mi tu re", "bb": "ka el im tu er", "cc": "sch ung ei tu lo"}
    texts = [(k * 1000 + n, prose(n, 30, s)) for k, s in enumerate(sounds.values()) for n in range(60)]
    docs = make_docs(texts).withColumn("lang", F.element_at(F.lit(list(sounds)), (F.col("doc_id") / 1000).cast("int") + 1))
    model = language.learn_languages(docs.filter("doc_id % 3 > 0"))
    found = docs.filter("doc_id % 3 = 0").select("lang", language.predict_language(model)("text").alias("p")).collect()
    assert np.mean([r.lang == r.p.lang_pred for r in found]) > 0.95
    odd = odd_docs.select("text", language.predict_language(model)("text").alias("p")).collect()
    assert all((r.p.lang_pred == "und") == (not re.search(r"[^\W\d_]", r.text or "")) and 0 <= r.p.score <= 1 for r in odd)


def test_many_texts_in_several_scripts(spark):
    sounds = {"aa": "ka lo mi tu re", "bb": "ка ло ми ту ре", "cc": "ак ол им ут ер", "dd": "κα λο μι του ρε"}
    rows = [(k * 10_000 + n, prose(n, 12, s), lang) for k, (lang, s) in enumerate(sounds.items()) for n in range(1100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(docs.filter("doc_id % 10000 < 1000"))
    found = docs.filter("doc_id % 10000 >= 1000").select("lang", language.predict_language(model)("text").alias("p")).collect()
    assert np.mean([r.lang == r.p.lang_pred for r in found]) > 0.98


def test_texts_in_a_language_not_learned_are_dropped(spark):
    sounds = {"aa": "ka lo mi tu re", "bb": "ek ol im ut er", "cc": "sch ung ei pf st"}
    rows = [(k * 1000 + n, prose(n, 40, s), lang) for k, (lang, s) in enumerate(sounds.items()) for n in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(docs.filter("lang != 'cc' and doc_id % 4 > 0"))
    kept = Counter(r.lang for r in language.keep_known_languages(docs.filter("doc_id % 4 = 0"), model).collect())
    assert kept["cc"] == 0 and min(kept["aa"], kept["bb"]) >= 95


def test_bsd_licences_are_told_apart(make_docs):
    opening = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    third = "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
    found = licenses.find_licenses(make_docs([(2, opening), (3, opening + third)])).collect()
    either = "BSD-2-Clause OR BSD-3-Clause"
    assert sorted((r.doc_id, r.license) for r in found) == [(2, either), (3, either), (3, "BSD-3-Clause")]


def test_pipeline_keeps_clean_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.staged(stage(spark, kept, sf001), "test")
        assert kept.columns == docs.columns
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    texts = kept.join(labels, "doc_id").groupBy("quality").count().collect()
    assert {r.quality for r in texts} == {1}
    assert kept.count() == kept.select("text").distinct().count() > 0.7 * docs.count()
    packed = corpus_pipeline.packing(spark, kept, sf001)
    assert packed.select("doc_id").distinct().count() == kept.count()
