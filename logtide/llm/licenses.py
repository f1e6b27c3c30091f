"""Finding licence notices in documents.

Texts are read in overlapping windows of ten words. A window's MinHash values
over its word pairs are looked up among those of the licence templates; this
picks the templates a document may hold. A template is reported if the document
contains at least 80% of its five-word shingles. Licences of one family differ in
a word or a number only, so a template gives way to another that, in the passage
most like it, matches by the same shingles and by more.

Each of 14 values is a band of its own. The shortest notice, five words, shares
four of the nine pairs of a window that covers it, so it is retrieved with a
probability of 1 - (5/9)^14 = 99.97%; one of ten words or more always fills a
whole window somewhere and is always retrieved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.expressions import once
from logtide.llm.storage import documents

WINDOW_WORDS = 10
STRIDE = 5
BANDS = 14
SHINGLE_WORDS = 5
LEAST_CONTAINMENT = 0.8

#: SPDX identifier, name and version of the GNU licences, whose notices share their wording.
GNU_LICENSES = [
    ("GPL-1.0", "General", "1"),
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
]

#: Wording of common licence notices by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    *[(spdx, f"This work is licensed under the GNU {name} Public License, version {version}.") for spdx, name, version in GNU_LICENSES],
    *[
        (
            spdx,
            f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
            f"Public License as published by the Free Software Foundation, either version {version} of the License",
        )
        for spdx, name, version in GNU_LICENSES
    ],
    (  # both open with this paragraph; the clause after it belongs to the second alone
        "BSD-2-Clause OR BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    (
        "BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
]


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def _shingles(words: Column) -> Column:
    """A hash for each run of five words in turn; a shorter text is one run."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1)))
    return F.transform(starts, lambda at: F.xxhash64(F.slice(words, at, SHINGLE_WORDS)))


def _band_keys(words: Column, stride: int) -> Column:
    """The MinHash values of every window, each hashed with the number of its band."""
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.xxhash64(a, b))
    last = F.greatest(F.size(words) - WINDOW_WORDS + stride, F.lit(1))
    starts = F.sequence(F.lit(1), last, F.lit(stride))
    lowest = lambda window: F.array(*[F.array_min(F.transform(window, lambda p: F.xxhash64(p, F.lit(b)))) for b in range(BANDS)])
    windows = lambda pairs: F.transform(starts, lambda at: once(F.slice(pairs, at, WINDOW_WORDS - 1), lowest))
    return F.array_distinct(F.flatten(once(pairs, windows)))


def prepare_templates(spark: SparkSession, templates: list[tuple[str, str]]) -> tuple[Column, Column]:
    """Two literals: an array of name, wording, band keys and shingles of each template, and the band keys of all."""
    rows = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(text).alias("notice")) for name, text in templates])
    words = _words(F.col("notice"))
    keys = once(words, lambda words: F.struct(_band_keys(words, 1).alias("keys"), F.array_distinct(_shingles(words)).alias("shingles")))
    read = spark.range(1).select(F.inline(rows)).select("license", "notice", keys.alias("k")).select("license", "notice", "k.*")
    found = read.collect()
    known = F.array(*[F.struct(*[F.lit(value).alias(name) for name, value in row.asDict().items()]) for row in found])
    return known, F.lit(sorted({key for row in found for key in row["keys"]}))


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """``doc_id, license, notice, containment`` for every template that a row's text contains.

    Of templates that match by the same shingles, only the one that the passage contains most of is reported.

    ``templates`` are (name, wording) with five words or more. Texts that are
    null, empty or shorter than five words contain none.
    """
    known, known_keys = prepare_templates(docs.sparkSession, templates)

    def contained(words: Column) -> Column:
        common = F.array_intersect(_band_keys(words, STRIDE), known_keys)
        met = once(common, lambda keys: F.when(F.size(keys) > 0, F.filter(known, lambda t: F.arrays_overlap(t["keys"], keys))))
        return once(met, lambda met: F.when(F.size(met) > 0, once(_shingles(words), lambda own: passages(met, own))))

    def passages(met: Column, own: Column) -> Column:
        contained = F.transform(met, lambda t: F.struct(t.alias("t"), share(t, own).alias("containment")))
        placed = F.transform(F.filter(contained, lambda m: m["containment"] >= LEAST_CONTAINMENT), lambda m: with_passage(m, own))
        kept = once(placed, lambda placed: F.filter(placed, lambda m: ~F.exists(met, lambda other: explains(other, m))))
        return F.transform(kept, lambda m: F.struct(m["t"]["license"].alias("license"), m["t"]["notice"].alias("notice"), m["containment"].alias("containment")))

    def share(template: Column, some: Column) -> Column:
        return F.size(F.array_intersect(template["shingles"], some)) / F.size(template["shingles"])

    def with_passage(match: Column, own: Column) -> Column:
        """The match with the stretch of the text, as long as the template, that has most of it."""
        template = match["t"]
        starts = F.filter(F.sequence(F.lit(1), F.size(own)), lambda at: F.array_contains(template["shingles"], F.get(own, at - 1)))
        stretch = lambda at: F.slice(own, at, F.size(template["shingles"]) + SHINGLE_WORDS)
        most = F.array_max(F.transform(starts, lambda at: F.struct(share(template, stretch(at)).alias("part"), (-at).alias("before"))))
        return once(most, lambda most: F.struct(template.alias("t"), match["containment"].alias("containment"), most["part"].alias("part"), stretch(-most["before"]).alias("passage")))

    def explains(other: Column, match: Column) -> Column:
        unexplained = F.array_except(F.array_intersect(match["t"]["shingles"], match["passage"]), other["shingles"])
        return (share(other, match["passage"]) > match["part"]) & (F.size(unexplained) == 0)

    return docs.select("doc_id", F.inline(once(_words(F.coalesce("text", F.lit(""))), contained)))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licenses(documents(spark, base_dir))
