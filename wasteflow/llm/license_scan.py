"""Find licence notices in texts, with built-in column functions only.

A passage is compared to known notices by the Dice coefficient of their word
pairs: twice the shared pairs over the pairs of both. A notice with far more or
far fewer pairs than the passage can't reach the threshold whatever they share,
so only notices of a similar size are compared at all. Texts without any of the
words that the notices can't do without are passed over.

Passages are the whole text, each line, and runs of words as long as a notice,
placed where a word pair stands of which a similar run needs at least one. These runs go across line
breaks, so wrapped notices and those amid other words are found as well.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_DICE = 0.8

# Notices by SPDX identifier, as their publishers word them.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:",
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2"],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved"],
}


def normalised(text: Column) -> Column:
    """Lower-case letters and digits with single blanks between words."""
    return F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def word_pairs(words: Column) -> Column:
    """Distinct pairs of neighbouring words, as hashes."""
    return F.array_distinct(F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b))))


def anchors(templates: list[list[str]], min_dice: float = MIN_DICE) -> set[str]:
    """Words of which every passage similar enough to one of ``templates`` holds at least one.

    A similar passage shares a certain number of a template's word pairs. If
    fewer pairs than that lack all anchors, it can't do without them. Long words
    are preferred, since few texts hold them.
    """
    chosen: set[str] = set()
    for words in templates:
        pairs = set(zip(words, words[1:], strict=False))
        needed = ceil(len(pairs) * min_dice / (2 - min_dice))
        while sum(not chosen & set(pair) for pair in pairs) >= needed:
            free = [pair for pair in pairs if not chosen & set(pair)]
            chosen.add(max({w for pair in free for w in pair}, key=lambda w: (len(w) ** 3 * sum(w in pair for pair in free), w)))
    return chosen


def next_hashes(words: Column) -> Column:
    """The hash of each word with the next one, in order."""
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.xxhash64(a, b))


def _templates(spark: SparkSession, notices: dict[str, list[str]]) -> list[tuple[str, list[str], list[int], list[int]]]:
    """Name, words, distinct word pairs and all word pairs in order of each notice."""
    rows = [(name, text) for name, texts in notices.items() for text in texts]
    split = spark.createDataFrame(rows, "name string, text string").select("name", F.split(normalised(F.col("text")), " ").alias("words"))
    return [tuple(r) for r in split.select("name", "words", F.array_compact(word_pairs(F.col("words"))), next_hashes(F.col("words"))).collect()]


def anchor_pairs(words: list[str], min_dice: float = MIN_DICE) -> list[int]:
    """Where the word pairs of a template begin of which every similar passage holds at least one.

    A similar passage lacks no more than a certain number of the template's
    pairs, so one more than that is enough. Pairs of long words are preferred,
    since few texts hold them.
    """
    pairs = {pair: at for at, pair in reversed(list(enumerate(zip(words, words[1:], strict=False))))}
    dispensable = len(pairs) - ceil(len(pairs) * min_dice / (2 - min_dice))
    chosen = set(sorted(pairs, key=lambda pair: (-len(pair[0]) - len(pair[1]), pair))[: dispensable + 1])
    return [at for at, pair in enumerate(zip(words, words[1:], strict=False)) if pair in chosen]


def _places(templates: list[tuple[list[str], list[int]]], min_dice: float) -> dict[int, list[tuple[int, int]]]:
    """For each anchor pair, by its hash: how many words before it a notice begins, and how many words it has."""
    around: dict[int, set[tuple[int, int]]] = {}
    for words, hashes in templates:
        for at in anchor_pairs(words, min_dice):
            around.setdefault(hashes[at], set()).add((at, len(words)))
    return {pair: sorted(own) for pair, own in sorted(around.items())}


def _runs(places: dict[int, list[tuple[int, int]]]) -> Column:
    """Runs of words that stand around an anchor pair as a notice does.

    ``hits`` has the positions of anchor pairs in ``hashes``, the hash of each
    word with the next one, and ``line_of`` the line of each word. A run is
    first one number, begin and length, since only those are made distinct in linear time.
    """
    known = F.create_map(*(x for pair, own in places.items() for x in (F.lit(pair), F.array(*(F.struct(F.lit(at).alias("at"), F.lit(n).alias("n")) for at, n in own)))))

    def begin(i: Column, p: Column) -> Column:
        inside = (i >= p["at"]) & (i - p["at"] + p["n"] <= F.size("line_of"))
        return F.when(inside, F.shiftleft((i - p["at"]).cast("bigint"), 32) + p["n"])

    def run(code: Column) -> Column:
        first, n = F.shiftright(code, 32).cast("int"), code.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")
        own = F.array_distinct(F.transform(F.sequence(first, first + n - 2), lambda i: F.get("hashes", i)))
        return F.struct(F.get("line_of", first).alias("line"), F.get("line_of", first + n - 1).alias("last"), first.alias("begin"), n.alias("n"), own.alias("pairs"))

    placed = F.flatten(F.transform("hits", lambda i: F.transform(F.element_at(known, F.get("hashes", i)), lambda p: begin(i, p))))
    return F.transform(F.array_distinct(F.array_compact(placed)), run)


def _apart(runs: Column) -> Column:
    """The runs that resemble a notice most, without those that overlap a better one."""
    nothing = F.slice(runs, 1, 0)
    overlaps = lambda x, y: (x["begin"] < y["begin"] + y["n"]) & (y["begin"] < x["begin"] + x["n"])
    return F.aggregate(F.array_sort(runs), nothing, lambda kept, x: F.when(F.exists(kept, lambda y: overlaps(x, y)), kept).otherwise(F.concat(kept, F.array(x))))


def find_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: dict[str, list[str]] | None = None, min_dice: float = MIN_DICE) -> DataFrame:
    """Licence notices in texts, and texts that are a notice as a whole.

    One row per row of ``docs``: ``doc_id`` and ``notices``, an array of
    ``line`` (from 1; 0 for the whole text), ``license`` and ``dice``. Each line
    gets the notice that it resembles most, the first by name if several do
    equally. A text of one line is reported as line 0. A notice that is wrapped
    or stands amid other words has the line where it begins; it is left out if
    the whole text or one of its lines is reported for the same licence. NULL
    texts have none.
    """
    templates = _templates(docs.sparkSession, notices or NOTICES)
    places = _places([(words, hashes) for _, words, _, hashes in templates], min_dice)
    named = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.lower(F.coalesce(F.col(text_col).cast("string"), F.lit(""))).alias("lower"))
    possible = reduce(Column.__or__, [F.col("lower").contains(word) for word in sorted(anchors([words for _, words, *_ in templates], min_dice))])
    # Each step reads the columns of the one before more than once, so Spark computes them once per text.
    lines = F.split(F.regexp_replace("lower", r"[^\p{L}\p{N}\n]+", " "), "\n")
    split = named.select("row", "doc_id", F.when(possible, F.transform(lines, lambda x: F.array_remove(F.split(x, " "), ""))).alias("lines"))
    # The line of each word; a text of one line has the number 0.
    line_of = F.flatten(F.transform("lines", lambda x, i: F.array_repeat(F.when(F.size("lines") > 1, i + 1).otherwise(0), F.size(x))))
    hashed = split.select("*", line_of.alias("line_of"), F.flatten("lines").alias("words")).select("row", "doc_id", "lines", "line_of", next_hashes(F.col("words")).alias("hashes"))
    hits = F.array_compact(F.transform("hashes", lambda x, i: F.when(x.isin(*places), i)))
    marked = hashed.select("*", hits.alias("hits"))
    # A text or line without an anchor pair can't resemble a notice. The whole text always comes first, so that every text keeps a row.
    passage = lambda line, hashes: F.struct(line.alias("line"), line.alias("last"), F.lit(-1).alias("begin"), F.lit(0).alias("n"), F.array_distinct(hashes).alias("pairs"))
    nothing = F.array(passage(F.lit(0), F.array().cast("array<bigint>")))
    own_line = lambda i: F.when((F.get("line_of", i) > 0) & (F.get("line_of", i) == F.get("line_of", i + 1)), F.get("line_of", i))
    each = F.transform(F.array_distinct(F.array_compact(F.transform("hits", own_line))), lambda line: passage(line, next_hashes(F.get("lines", line - 1))))
    passages = F.when(F.size("hits") > 0, F.concat(F.array(passage(F.lit(0), F.col("hashes"))), each, _runs(places))).otherwise(nothing)
    smallest = min(len(pairs) for _, _, pairs, _ in templates) * min_dice / (2 - min_dice)
    compared = marked.select("row", "doc_id", F.inline(passages)).where((F.size("pairs") >= smallest) | (F.col("line") == 0))
    n = F.size("pairs")

    def dice(words: list[str], pairs: list[int]) -> Column:
        # A run is only compared to notices of its own length: a shorter one would leave out words that differ.
        comparable = F.col("n").isin(0, len(words)) & n.between(len(pairs) * min_dice / (2 - min_dice), len(pairs) * (2 - min_dice) / min_dice)
        shared = F.size(F.array_intersect("pairs", F.array(*map(F.lit, pairs))))
        return F.when(comparable, 2.0 * shared / (n + len(pairs))).otherwise(0.0)

    # The smallest struct has the highest coefficient, then the first name.
    best = F.least(*(F.struct((-dice(words, pairs)).alias("rank"), F.lit(name).alias("license")) for name, words, pairs, _ in templates))
    scored = compared.select("row", "doc_id", "line", "last", "begin", "n", best.alias("best"))
    alike, is_run = F.col("best.rank") <= -min_dice, F.col("n") > 0
    notice = F.when(alike & ~is_run, F.struct("line", F.col("best.license").alias("license"), (-F.col("best.rank")).alias("dice")))
    run = F.when(alike & is_run, F.struct("best.rank", "best.license", "begin", "n", "line", "last"))
    found = scored.select("row", "doc_id", notice.alias("notice"), run.alias("run"), (~is_run & (F.col("line") == 0)).alias("whole"))
    found = found.where(F.col("whole") | F.col("notice").isNotNull() | F.col("run").isNotNull())
    grouped = found.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.collect_list("notice").alias("notices"), _apart(F.collect_list("run")).alias("runs"))
    reported = lambda x: F.exists("notices", lambda y: (y["license"] == x["license"]) & ((y["line"] == 0) | y["line"].between(x["line"], x["last"])))
    others = F.transform(F.filter("runs", lambda x: ~reported(x)), lambda x: F.struct(x["line"].alias("line"), x["license"].alias("license"), (-x["rank"]).alias("dice")))
    return grouped.select("doc_id", F.array_sort(F.concat("notices", others)).alias("notices"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the licences that its notices name, and how closely the best one follows a known wording."""
    found = find_notices(spark.read.parquet(f"{data_dir}/documents.parquet"))
    names = F.array_sort(F.array_distinct(F.transform("notices", lambda x: x["license"])))
    return found.select(
        "doc_id", names.alias("licenses"), F.size("notices").cast("bigint").alias("n_notices"),
        F.array_max(F.transform("notices", lambda x: x["dice"])).alias("best_dice"), "notices",
    )
