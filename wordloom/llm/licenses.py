"""License notices in documents, found by voting on alignment diagonals.

Every word n-gram of a document that also occurs in a notice votes for the
offset between the two. Votes are counted per offset, neighbouring offsets are
merged (an inserted or dropped word shifts the rest of a notice by one), and
each merged span is verified word by word against the notice. It must hold the
words that tell a notice from similar ones of other licenses, and where notices
overlap the one with most words in common stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom import session
from wordloom.llm import spans
from wordloom.llm import text as texts

# Phrases whose consecutive words name a license by themselves.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Openings of the public license notices, and their usual one-line forms.
NOTICES = [
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU General Public License as published by the Free Software Foundation",
    ),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    (
        "apache",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ),
    ("mit", "Released under the MIT License."),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    ("bsd", "Released under the BSD License."),
    ("isc", "Released under the ISC License."),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    ("mpl", "Licensed under the Mozilla Public License, Version 2.0."),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("epl", "Licensed under the Eclipse Public License, Version 2.0."),
    (
        "epl",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License",
    ),
    ("ecl", "Licensed under the Educational Community License, Version 2.0."),
    ("lgpl", "This work is licensed under the GNU Lesser General Public License, version 3."),
    (
        "lgpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    ("agpl", "This work is licensed under the GNU Affero General Public License, version 3."),
    (
        "agpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU Affero General Public License as published by the Free Software Foundation",
    ),
    (
        "bsl",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
        "and accompanying documentation covered by this license",
    ),
    (
        "zlib",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
        "held liable for any damages arising from the use of this software.",
    ),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("cc0", "Licensed under CC0 1.0."),
    (
        "cc0",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
        "this work",
    ),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    *(
        notice
        for short, name in {
            "SA": "ShareAlike", "ND": "NoDerivatives", "NC-SA": "NonCommercial-ShareAlike", "NC-ND": "NonCommercial-NoDerivatives"
        }.items()
        for notice in (
            (f"cc-by-{short.lower()}", f"Licensed under CC BY-{short} 4.0."),
            (
                f"cc-by-{short.lower()}",
                f"This work is licensed under a Creative Commons Attribution-{name} 4.0 International License.",
            ),
        )
    ),
]

GRAM = 3  # words per n-gram
SLACK = 4  # offsets this close belong to one span
SHARE = 0.8  # part of a notice's words that a span must hold, in order


@dataclass
class _Rules:
    passages: spans.Passages
    phrases: list[tuple[np.ndarray, str]]
    known: np.ndarray
    reach: int
    telling: list[np.ndarray]  # for each notice, which of its words a span must hold


def _rules(notices: list[tuple[str, str]]) -> _Rules:
    passages = spans.Passages.of([*(n for _, n in notices), *PHRASES], GRAM)
    phrases = list(zip(passages.words[len(notices) :], PHRASES.values(), strict=True))
    passages.words = passages.words[: len(notices)]
    telling = [np.zeros(len(words), bool) for words in passages.words]
    for (label, _), words, tells in zip(notices, passages.words, telling, strict=True):
        for (other, _), near in zip(notices, passages.words, strict=True):
            if label != other and _in_order(near, words) >= SHARE * len(words):
                tells |= ~np.isin(words, near)
    return _Rules(passages, phrases, passages.known(), max(map(len, passages.words)) + SLACK, telling)


_SCANNED = (
    "row long, doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels array<string>, "
    "hits array<struct<at:long,gram:long>>, near array<struct<start:long,words:array<long>>>"
)


def _scan(batches: Iterator[pa.RecordBatch], rules: _Rules, types: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row, doc_id, text in zip(*(batch[c].to_pylist() for c in ("row", "doc_id", "text")), strict=True):
            words = rules.passages.number(texts.ascii_words(text))
            places, labels = [], set()
            for phrase, label in rules.phrases:
                count = len(words) - len(phrase) + 1
                if count > 0:
                    same = words[:count] == phrase[0]
                    for i in range(1, len(phrase)):
                        same &= words[i : i + count] == phrase[i]
                    if len(at := np.flatnonzero(same)):
                        places += [at]
                        labels.add(label)
            grams = rules.passages.grams(words)
            hits = np.flatnonzero(spans.is_in(grams, rules.known))
            near = spans.regions(hits, len(words), rules.reach, 1 << 40)
            rows.append(
                {
                    "row": row, "doc_id": doc_id, "n_words": len(words), "n_base": sum(map(len, places)),
                    "first_word": min((int(p[0]) for p in places), default=None),
                    "last_word": max((int(p[-1]) for p in places), default=None),
                    "base_labels": sorted(labels),
                    "hits": [{"at": int(i), "gram": int(grams[i])} for i in hits],
                    "near": [{"start": a, "words": words[a:b]} for a, b in near],
                }
            )
        yield pa.RecordBatch.from_pylist(rows, types)


def _in_order(found: np.ndarray, wanted: np.ndarray) -> int:
    """Length of the longest common subsequence of two word arrays."""
    best = np.zeros(len(wanted) + 1, np.int64)
    for word in found:
        best[1:] = np.maximum.accumulate(np.maximum(best[1:], best[:-1] + (wanted == word)))
    return int(best[-1])


def find_notices(scanned: DataFrame, rules: _Rules, notices: list[tuple[str, str]]) -> DataFrame:
    """Verified spans: row, label, first and last word, share of the notice and its words found."""
    spark = scanned.sparkSession
    places = [
        (int(gram), k, at)
        for k, words in enumerate(rules.passages.words)
        for at, gram in enumerate(rules.passages.grams(words).tolist())
    ]
    # One row per word of the notices, which are part of the program.
    templates = F.broadcast(spark.createDataFrame(places, "gram long, notice int, place int"))
    hits = scanned.select("row", F.explode("hits").alias("hit")).select("row", "hit.*")
    votes = hits.join(templates, "gram").groupBy("row", "notice", (F.col("at") - F.col("place")).alias("offset"))
    votes = votes.agg(F.count("*").alias("votes"))
    by_offset = Window.partitionBy("row", "notice").orderBy("offset")
    starts = F.when(F.col("offset") - F.lag("offset").over(by_offset) <= SLACK, 0).otherwise(1)
    merged = votes.withColumn("starts", starts).withColumn("span", F.sum("starts").over(by_offset))
    merged = merged.groupBy("row", "notice", "span").agg(
        F.min("offset").alias("low"), F.max("offset").alias("high"), F.sum("votes").alias("votes")
    )
    near = scanned.where(F.size("hits") > 0).select("row", F.explode("near").alias("near")).select("row", "near.*")
    within = (F.col("low") >= F.col("start") - rules.reach) & (F.col("low") < F.col("start") + F.size("words"))
    found = merged.join(near, "row").where(within)
    wanted = list(zip((w.tolist() for w in rules.passages.words), rules.telling, strict=True))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                notice, telling = np.array(wanted[r["notice"]][0]), wanted[r["notice"]][1]
                begin = max(0, r["low"] - r["start"])
                part = np.array(r["words"][begin : max(0, r["high"] - r["start"]) + len(notice)])
                same = _in_order(part, notice)
                share = same / len(notice)
                if share >= SHARE and (not telling.any() or same - _in_order(part, notice[~telling]) >= telling.sum()):
                    first = r["start"] + begin
                    out.append((r["row"], notices[r["notice"]][0], first, first + len(part) - 1, share, same))
            columns = list(zip(*out, strict=True)) or [[]] * 6
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.int64()]
            names = ["row", "label", "first", "last", "share", "same"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return found.select("row", "notice", "low", "high", "start", "words").mapInArrow(
        verify, "row long, label string, first long, last long, share double, same long"
    )


def _beaten(one: Column, by: Column) -> Column:
    """Whether a span of another license covers most of this one and has more words of its notice."""
    common = F.least(one["last"], by["last"]) - F.greatest(one["first"], by["first"]) + 1
    shorter = F.least(one["last"] - one["first"], by["last"] - by["first"]) + 1
    return (one["label"] != by["label"]) & (by["same"] > one["same"]) & (common * 2 > shorter)


def scan(docs: DataFrame, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """License labels of every row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, the places where a phrase of ``PHRASES`` stands
    (n_base, first_word, last_word, base_labels), labels (those and the
    verified notices'), score (largest share of a notice, 1 for a phrase, 0
    without any) and spans of the notices. A null text has no words. Rows with
    null or repeated identifiers keep their own results; other columns are not
    read.
    """
    notices = NOTICES if notices is None else notices
    texts.prepare(docs.sparkSession)
    rules = _rules(notices)
    rows = docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    types = texts.arrow_schema(_SCANNED)
    scanned = session.materialize(rows.mapInArrow(lambda b: _scan(b, rules, types), _SCANNED), "license-scan")
    every = F.array_sort(F.collect_set(F.struct("first", "last", "label", "share", "same")))
    found = find_notices(scanned, rules, notices).groupBy("row").agg(every.alias("every"))
    best = F.filter("every", lambda one: ~F.exists("every", lambda by: _beaten(one, by)))
    found = found.select("row", best.alias("spans")).select(
        "row", "spans", F.array_distinct("spans.label").alias("found"), F.array_max("spans.share").alias("share")
    )
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    none = F.array().cast("array<string>")
    return scanned.drop("hits", "near").join(found, "row", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        joined("base_labels").alias("base_labels"),
        joined(F.array_union("base_labels", F.coalesce("found", none))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
        "spans",
    )
