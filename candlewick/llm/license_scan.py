"""Search for license notices in documents, with DataFrame functions only.

Each text is read in overlapping windows of six words, which hold two shingles of five
words. MinHash bands of one value each retrieve the notices that share a shingle with
a window: a window holding one shingle of a notice collides in a given band with
probability 1/2 at least, so that all bands miss it once in 2^20 times. Around each
hit, the share of the notice's shingles that the text really holds is then computed.
Notices of fewer than five words are looked up by windows of their own length.
Licenses often share most of their words, so each window counts for the notice that
the text holds best there, and of equal ones for the longest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5  # words
STRIDE = 2  # words from one window to the next: each shingle lies in one window
BANDS = 20
MIN_CONTAINMENT = 0.8
BROADCAST_WORDS = 20_000  # of all notices of a scan, up to which they are broadcast

# Notices by SPDX identifier, as projects state them in files and pages. Licenses that share
# most of their text are told apart by a passage that only one of them has.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "The above copyright notice and this permission notice shall be included in all copies or substantial"
            " portions of the Software"),
    ("MIT-0", "Software is furnished to do so. THE SOFTWARE IS PROVIDED"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "under the terms of the GNU General Public License as published by the Free Software"
                         " Foundation, either version 3 of the License, or (at your option) any later version"),
    ("GPL-2.0-or-later", "under the terms of the GNU General Public License as published by the Free Software"
                         " Foundation; either version 2 of the License, or (at your option) any later version"),
    ("AGPL-3.0-or-later", "under the terms of the GNU Affero General Public License as published by the Free Software"
                          " Foundation, either version 3 of the License, or (at your option) any later version"),
    ("LGPL-3.0-or-later", "under the terms of the GNU Lesser General Public License as published by the Free Software"
                          " Foundation, either version 3 of the License, or (at your option) any later version"),
    ("LGPL-2.1-or-later", "under the terms of the GNU Lesser General Public License as published by the Free Software"
                          " Foundation; either version 2.1 of the License, or (at your option) any later version"),
    ("BSD-2-Clause", "provided with the distribution. THIS SOFTWARE IS PROVIDED BY"),
    ("BSD-3-Clause", "nor the names of its contributors may be used to endorse or promote products derived from this"
                     " software without specific prior written permission"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
            " hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", "with or without fee is hereby granted. THE SOFTWARE IS PROVIDED"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring"
                " rights to this work"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the"
                " software and accompanying documentation covered by this license"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications,"
             " and to alter it and redistribute it freely"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public"
                " License 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
]
NOTICES += [notice for name, family, version in (
    ("GPL-2.0-only", "General", "2"), ("GPL-3.0-only", "General", "3"), ("LGPL-2.1-only", "Lesser General", "2.1"),
    ("LGPL-3.0-only", "Lesser General", "3"), ("AGPL-3.0-only", "Affero General", "3")) for notice in (
    (name, f"GNU {family} Public License as published by the Free Software Foundation, version {version}."),
    (name, f"under the terms of the GNU {family} Public License version {version} as published by the Free Software"
           " Foundation"))]
NOTICES += [(f"CC-{code}-{version}", f"This work is licensed under a Creative Commons {name} {version} {area} License.")
            for version, area in (("3.0", "Unported"), ("4.0", "International"))
            for code, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"),
                               ("BY-ND", "Attribution-NoDerivatives" if version == "4.0" else "Attribution-NoDerivs"),
                               ("BY-NC", "Attribution-NonCommercial"),
                               ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                               ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives" if version == "4.0"
                                else "Attribution-NonCommercial-NoDerivs"))]
NOTICES += [(name, f"SPDX-License-Identifier: {name}") for name in (
    "MIT", "MIT-0", "ISC", "0BSD", "Zlib", "Unlicense", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC0-1.0",
    "MPL-2.0", "EPL-2.0", "GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later",
    "LGPL-2.1", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0", "LGPL-3.0-only", "LGPL-3.0-or-later", "AGPL-3.0",
    "AGPL-3.0-only", "AGPL-3.0-or-later", "CC-BY-4.0", "CC-BY-SA-4.0")]


def _words(text: Column) -> Column:
    """Lower-case words, which other signs separate; the first and last may be empty."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")


def _shingles(words: Column) -> Column:
    """Distinct shingles of an array of words; fewer words are one shingle."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.array_join(F.slice(words, i, SHINGLE), " ")))


def _first_words(length: int, skip: int = 0) -> Column:
    """Hash of ``length`` words of the window at ``at``."""
    return F.xxhash64(F.lit(length), *[F.get("words", F.col("at") + skip + i) for i in range(length)])


def _band_values(texts: DataFrame, last: Column, stride: int, short: list[int]) -> DataFrame:
    """``texts`` (with ``words``) for each window up to ``last`` and each band: ``at`` and ``value``.

    For the lengths ``short``, the words at each place of the window are values too.
    """
    windows = texts.withColumn("at", F.explode(F.sequence(F.lit(0), F.greatest(last, F.lit(0)), F.lit(stride))))
    word = [F.get("words", F.col("at") + i) for i in range(SHINGLE + 1)]
    windows = windows.withColumn("first_shingle", F.xxhash64(*word[:-1])).withColumn(
        "second_shingle", F.when(word[-1].isNull(), F.xxhash64(*word[:-1])).otherwise(F.xxhash64(*word[1:])))
    least = [F.least(F.xxhash64("first_shingle", F.lit(k)), F.xxhash64("second_shingle", F.lit(k)))
             for k in range(BANDS)]
    return windows.withColumn("value", F.explode(F.array(
        *least, *[_first_words(n, skip) for n in short for skip in range(stride)])))


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """doc_id, license, containment, first_word for every license notice found in ``docs`` (doc_id, text).

    ``notices`` lists (license, text); a license may have several. ``containment`` is
    the share of a notice's shingles that stand close together in the document, 0.8 at
    least, and ``first_word`` the number of the window that holds most of them; of a
    license found more than once the best place is given. Where notices overlap, only
    the one held best is found. A null text holds nothing.
    Rows that repeat a doc_id count as one document; an empty table gives no rows.
    """
    notices = NOTICES if notices is None else notices
    listed = (docs.sparkSession.createDataFrame(notices, "license string, notice string")
              .withColumn("words", F.filter(_words(F.col("notice")), lambda w: w != "")).where("size(words) > 0"))
    lengths = [r[0] for r in listed.select(F.size("words")).distinct().collect()]
    short = sorted(n for n in lengths if n < SHINGLE)
    values = _band_values(listed.where(F.size("words") >= SHINGLE), F.size("words") - SHINGLE, 1, [])
    columns = ["value", "license", "words"]
    values = values.select(columns)
    for n in short:
        values = values.unionByName(listed.where(F.size("words") == n).withColumn("at", F.lit(0))
                                    .withColumn("value", _first_words(n)).select(columns))
    keys = (values.select("value", "license", F.size("words").alias("length"),
                                     _shingles(F.col("words")).alias("wanted")).distinct())
    if sum(len(text.split()) for _, text in notices) <= BROADCAST_WORDS:
        keys = F.broadcast(keys)
    texts = docs.select("doc_id", F.xxhash64("text").alias("copy"), _words(F.col("text")).alias("words"))
    start = F.greatest(F.col("at") - F.col("length"), F.lit(0))
    hits = (_band_values(texts, F.size("words") - (1 if short else SHINGLE), STRIDE, short).join(keys, "value")
            .select("doc_id", "copy", "license", "at", "length", "wanted",
                    F.slice("words", start + 1, 2 * F.col("length") + SHINGLE + 1).alias("around"))
            .groupBy("doc_id", "copy", "license", "at", "length", "wanted").agg(F.first("around").alias("around")))
    share = F.when(F.col("length") < SHINGLE, F.lit(1.0)).otherwise(  # a short notice was found whole
        F.size(F.array_intersect("wanted", _shingles(F.col("around")))) / F.size("wanted"))
    best = (hits.select("doc_id", "copy", "license", "at", "length", share.alias("containment"))
            .where(F.col("containment") >= MIN_CONTAINMENT).groupBy("doc_id", "copy", "at")
            .agg(F.max(F.struct("containment", "length", "license")).alias("best"))
            .select("doc_id", "at", "best.containment", "best.license"))
    return (best.groupBy("doc_id", "license")
            .agg(F.max("containment").alias("containment"), F.min_by("at", F.struct(-F.col("containment"), "at"))
                 .cast("long").alias("first_word")))
