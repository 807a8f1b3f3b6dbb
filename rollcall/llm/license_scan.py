"""Licence notices in texts, by the Dice coefficient over word bigrams."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.plan import computed_once
from rollcall.llm.columns import tail

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
        "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
        "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
        "with the distribution.")
#: Usual wordings of licence notices by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License v3.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0-only", "Licensed under the GNU General Public License v2.0."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of "
                         "the GNU General Public License as published by the Free Software Foundation, either version "
                         "3 of the License, or (at your option) any later version."),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of "
                         "the GNU General Public License as published by the Free Software Foundation; either version "
                         "2 of the License, or (at your option) any later version."),
    ("AGPL-3.0-only", "Licensed under the GNU Affero General Public License, version 3."),
    ("LGPL-3.0-only", "Licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", f"{_BSD} Neither the name of the copyright holder nor the names of its contributors may be used to "
                     "endorse or promote products derived from this software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("LGPL-2.1-or-later", "This library is free software; you can redistribute it and/or modify it under the terms of "
                          "the GNU Lesser General Public License as published by the Free Software Foundation; either "
                          "version 2.1 of the License, or (at your option) any later version."),
    ("AGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of "
                          "the GNU Affero General Public License as published by the Free Software Foundation, either "
                          "version 3 of the License, or (at your option) any later version."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to this work."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
                        "International License."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 "
                        "International License."),
]
#: What tells licences with nearly the same notice apart: these words, and the number after one of the others.
KINDS = ["lesser", "affero", "later", "noncommercial", "sharealike", "noderivatives", "nc", "sa", "nd"]
VERSION = r"\b(?:version |v ?|bsd |(?:cc by|attribution)(?: [a-z]+)* )(\d+)\b"


def _marks(words: Column) -> Column:
    """The version that a notice names, if any, and its words among ``KINDS``."""
    return F.concat_ws(" ", F.regexp_extract(F.array_join(words, " "), VERSION, 1),
                       F.array_intersect(F.array(*map(F.lit, KINDS)), words))


def _bigrams(words: Column) -> Column:
    """Distinct pairs of neighbouring words, as 64-bit codes."""
    pairs = F.zip_with(words, tail(words, 2), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
    return F.array_distinct(F.filter(pairs, lambda p: p.isNotNull()))


def _plain(text: str) -> str:
    return re.sub(r"[^a-z0-9]+", " ", text.lower()).strip()


def _plain_words(text: Column | str) -> Column:
    return F.split(F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _inside(docs: DataFrame, known: Column, usual: set[int], dice: float, fewest: int) -> DataFrame:
    """Wordings that stand anywhere in a text: doc_id, license, score and notice (the words there).

    A stretch as long as the wording starts at each of the wording's pairs in the
    text. Of stretches that overlap, the one most like its wording counts, and the longer one among equals.
    """
    words = computed_once(docs.select("doc_id", _plain_words("text").alias("words")))
    codes = F.zip_with("words", tail(F.col("words"), 2), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
    coded = computed_once(words.select("doc_id", "words", codes.alias("codes")))
    placed = F.filter(F.transform("codes", lambda p, i: F.struct(p.alias("p"), i.alias("i"))), lambda x: x["p"].isin(usual))
    placed = computed_once(coded.select("doc_id", "words", placed.alias("placed"))).where(F.size("placed") >= fewest)
    placed = computed_once(placed.withColumn("there", F.array_distinct(F.col("placed.p"))))
    likely = F.filter(known, lambda k: F.size(F.array_intersect("there", k["pairs"])) >= k["size"] * (dice / (2 - dice)))
    placed = placed.withColumn("row", F.monotonically_increasing_id())
    each = placed.select("row", "doc_id", "words", "placed", F.explode(likely).alias("k"))
    own = F.filter("placed", lambda x: F.array_contains("k.pairs", x["p"]))
    each = computed_once(each.select("row", "doc_id", "words", "k", own.alias("own")))

    def stretch(x: Column, at: Column) -> Column:
        near = F.filter(F.slice("own", at + 1, F.col("k.length")), lambda y: y["i"] < x["i"] + F.col("k.length"))
        length = F.least(F.col("k.length"), F.size("words") - 1 - x["i"])
        common = F.size(F.array_distinct(F.transform(near, lambda y: y["p"])))
        score = common * 2.0 / (F.col("k.size") + common + length - F.size(near))
        return F.struct((-score).alias("less"), (-F.col("k.size")).alias("shorter"), F.col("k.license").alias("license"),
                        x["i"].alias("start"), (x["i"] + length).alias("end"),
                        F.array_join(F.slice("words", x["i"] + 1, length + 1), " ").alias("notice"))

    hits = F.filter(F.transform("own", stretch), lambda h: F.when(
        h["less"] <= -dice, _marks(F.split(h["notice"], " ")) == F.col("k.marks")).otherwise(False))
    hits = computed_once(each.select("row", "doc_id", hits.alias("hits"))).where(F.size("hits") > 0)
    best = hits.groupBy("row").agg(F.first("doc_id").alias("doc_id"),
                                   F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits"))
    apart = F.aggregate("hits", F.slice("hits", 1, 0), lambda kept, h: F.when(
        F.exists(kept, lambda k: (k["start"] <= h["end"]) & (h["start"] <= k["end"])), kept).otherwise(
        F.concat(kept, F.array(h))))
    return best.select("doc_id", F.explode(apart).alias("h")).select(
        "doc_id", "h.license", (-F.col("h.less")).alias("score"), "h.notice")


def license_notices(docs: DataFrame, notices: list[tuple[str, str]] | None = None, dice: float = 0.8) -> DataFrame:
    """Licence notices found in ``docs`` (doc_id, text): doc_id, license, score, notice and n_found.

    Every line of a text, and every paragraph of several lines, is lower-cased
    and cut into words of letters and digits. Its word pairs are compared with
    those of ``notices`` (licence, wording): Dice is twice the number of common
    pairs over the sum of both numbers. Wordings whose number of pairs rules out
    ``dice`` are not compared, nor are those that name another version or another
    kind of licence (such as lesser, affero or noncommercial). A line counts for the wording that it is most
    like (the first licence by name among equals).

    A licence without such a line is also looked for within the text, where a
    notice may share its line with other words or run over several paragraphs.

    One row per document and licence, with the best score, its line (or the
    words there) and the number of such lines and paragraphs (or places); no row
    for texts without a notice, null texts and wordings of a single word. Rows
    with equal or null doc_id are reported together.
    """
    notices = NOTICES if notices is None else notices
    spark = docs.sparkSession
    words = [F.split(F.lit(_plain(text)), " ") for _, text in notices]
    codes, marks = spark.range(1).select(F.array(*map(_bigrams, words)), F.array(*map(_marks, words))).first()
    lengths = [len(_plain(text).split()) - 1 for (_, text), pairs in zip(notices, codes) if pairs]
    marks = [m for m, pairs in zip(marks, codes) if pairs]
    notices = [(name, pairs) for (name, _), pairs in zip(notices, codes) if pairs]
    if not notices:
        return spark.createDataFrame([], "doc_id long, license string, score double, notice string, n_found long")
    nearest = (2 - dice) / dice  # largest quotient of two sizes at which the coefficient can be reached
    known = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(len(pairs)).alias("size"), F.lit(length).alias("length"),
                               F.lit(mark).alias("marks"), F.array(*map(F.lit, pairs)).alias("pairs"))
                      for (name, pairs), length, mark in zip(notices, lengths, marks)])
    shortest, longest = (size(len(pairs) for _, pairs in notices) for size in (min, max))
    paragraphs = F.filter(F.split("text", r"\n[ \t\r]*\n"), lambda p: F.contains(p, F.lit("\n")))
    parts = docs.select("doc_id", F.explode(F.concat(F.split("text", "\n"), paragraphs)).alias("notice"))
    sized = computed_once(parts.select("doc_id", "notice", _plain_words("notice").alias("words"))
                          ).select("doc_id", "notice", _bigrams(F.col("words")).alias("_pairs"))
    sized = computed_once(sized).where(F.size("_pairs").between(shortest / nearest, longest * nearest))
    # So many of a line's pairs must be those of one wording, and so occur in any of them.
    usual = {p for _, pairs in notices for p in pairs}
    sized = sized.where(F.size(F.filter("_pairs", lambda p: p.isin(usual))) >= F.size("_pairs") / nearest)
    sized = computed_once(sized.withColumn("_marks", _marks(_plain_words("notice"))))
    possible = F.filter(known, lambda k: (k["size"] <= F.size("_pairs") * nearest)
                        & (F.size("_pairs") <= k["size"] * nearest) & (k["marks"] == F.col("_marks")))
    scored = F.transform(possible, lambda k: F.struct(
        (F.size(F.array_intersect("_pairs", k["pairs"])) * -2.0 / (F.size("_pairs") + k["size"])).alias("less"),
        k["license"].alias("license")))
    best = computed_once(sized.select("doc_id", "notice", F.array_min(scored).alias("_best"))).where(F.col("_best.less") <= -dice)
    found = best.select("doc_id", F.col("_best.license").alias("license"), (-F.col("_best.less")).alias("score"), "notice")
    inside = _inside(docs, known, usual, dice, int(shortest / nearest))
    found = found.withColumn("whole", F.lit(True)).unionByName(inside.withColumn("whole", F.lit(False)))
    top = F.max(F.struct("whole", "score", "notice"))
    return found.groupBy("doc_id", "license").agg(
        top.alias("top"), F.count_if("whole").alias("n_whole"), F.count("*").alias("n")).select(
        "doc_id", "license", "top.score", "top.notice",
        F.when(F.col("top.whole"), F.col("n_whole")).otherwise(F.col("n")).alias("n_found"))
