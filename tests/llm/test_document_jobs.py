"""The jobs over a whole corpus folder against brute force; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from logtide.llm import exact_copies, language, packing, quality, shards, word_bpe
from tests.llm.test_corpus import BPE, prose

SOUNDS = {"aa": "ka lo mi tu re", "bb": "ek ol im ut er"}


@pytest.fixture(scope="module")
def corpus(spark, make_docs, odd_docs, tmp_path_factory):
    """A folder with documents and labels, and the documents' id, text and language as plain rows."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    good = [(k * 1000 + n, prose(n, 70 + n % 9, s), lang) for k, (lang, s) in enumerate(SOUNDS.items(), 1) for n in range(80)]
    poor = [(5000 + n, prose(n, 60).replace(" ", " # "), None) for n in range(40)]
    copies = [(6000 + n, "the same line\nagain " * 20, None) for n in range(60)]
    rows = [(r.doc_id, r.text, None) for r in odd_docs.collect()] + good + poor + copies
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(os.path.join(folder, "documents.parquet"))
    labels = [(i, 1) for i, _, _ in good[::2]] + [(i, 0) for i, _, _ in poor[::2]]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(os.path.join(folder, "labels.parquet"))
    return folder, rows


def left_out(doc_id: int | None, rest: int) -> bool:
    return doc_id is not None and crc32(str(doc_id).encode()) % 5 == rest


def test_shards_hold_near_equal_bytes(spark, corpus):
    folder, rows = corpus
    found = shards.document_shards(spark, folder).collect()
    sizes = [(i, len((t or "").encode()) + 8, crc32((t or "").encode())) for i, t, _ in rows]
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in found) == Counter(sizes)
    assert {(r.law, r.grown_shard) for r in found} == {("bytes", None)} and {r.shard for r in found} <= set(range(24))
    filled, whole = Counter(), Counter()
    for r in found:
        filled[r.shard] += r["size"]
        whole[r.text_crc32] += r["size"]  # equal texts stay together
    others = [n for n in filled.values() if n < sorted(whole.values())[-2]]  # two texts and their copies outgrow a shard each
    assert max(filled.values()) <= max(whole.values()) + sum(filled.values()) / 24
    assert max(others) < 2 * sum(others) / len(others)


def test_copies_of_the_folder(spark, corpus):
    folder, rows = corpus
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[hashlib.sha256(re.sub(r"[\x20\x09-\x0d]+", " ", text or "").encode()).hexdigest()].append(i)
    keep = {sha: min((i for i in ids if i is not None), default=None) for sha, ids in groups.items()}
    expected = Counter((i, keep[sha], len(ids), i == keep[sha], sha) for sha, ids in groups.items() for i in ids)
    columns = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert Counter(tuple(r[c] for c in columns) for r in exact_copies.document_copies(spark, folder).collect()) == expected


def test_quality_of_every_text(spark, corpus):
    folder, rows = corpus

    def counts(text):
        words = re.findall(r"[^\x20\x09-\x0d]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {k + d for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for d in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0d]", line)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)

    expected = Counter()
    for i, text, _ in rows:
        found = counts(text)
        expected[i, *found, found[0] < 50 or 100 * found[4] > 50 * found[0]] += 1
    judged = quality.document_quality(spark, folder).collect()
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert Counter(tuple(r[c] for c in columns) for r in judged) == expected
    kept = {r.doc_id for r in judged if r.kept}
    assert {i for i, _, lang in rows if lang} <= kept and not any(i in kept for i in range(5000, 6060))


def test_languages_of_every_text(spark, corpus):
    folder, rows = corpus
    found = language.document_languages(spark, folder).collect()
    assert Counter((r.doc_id, r.held_out) for r in found) == Counter((i, left_out(i, 0)) for i, _, _ in rows)
    predicted, own = {r.doc_id: r.lang_pred for r in found}, {i: lang for i, _, lang in rows if lang}
    held_out = [i for i in own if left_out(i, 0)]
    assert len(held_out) > 10 and np.mean([predicted[i] == own[i] for i in held_out]) > 0.95
    assert all(predicted[i] == "und" for i in (1, 2, 3)) and all(0 <= r.score <= 1 for r in found)


def test_tokens_and_sequences_of_every_text(spark, corpus):
    folder, rows = corpus
    library = Tokenizer.from_file(BPE)
    ids = [(i, library.encode(text or "", add_special_tokens=False).ids) for i, text, _ in rows]
    as_bytes = lambda some: np.array(some, "<u4").tobytes()
    sha = lambda data: hashlib.sha256(data).hexdigest()
    expected = Counter((i, len(own), sha(as_bytes(own)), sha(library.decode(own, skip_special_tokens=False).encode())) for i, own in ids)
    coded = word_bpe.encode_documents(spark, folder).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
    assert Counter(map(tuple, coded.collect())) == expected

    pieces = Counter()
    for i, own in ids:  # null and repeated ids have their pieces too
        own, at = [*own, 1], 0
        while at < len(own):
            length = min(2048, 1 << (len(own) - at).bit_length() - 1)
            pieces[i, at, length, crc32(as_bytes(own[at : at + length])), len(own)] += 1
            at += length
    packed = packing.document_sequences(spark, folder).collect()
    assert Counter((r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens) for r in packed) == pieces
    assert len({r.sequence_id for r in packed}) == len(packed) and {r.offset for r in packed} == {0}
