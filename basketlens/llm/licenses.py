"""Find licence notices with a paragraph classifier.

A sparse logistic regression over words, word pairs and triples gives every
paragraph a licence family or ``unknown``; a comparison with the family's known
notices confirms it.  The model is trained on the driver from the notices below and a
bounded sample of ordinary paragraphs, and applied inside each row: the
scan has no shuffle and no Python.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.common import read

#: Wordings by which texts state their licence, per family.
NOTICES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "mit": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Distributed under the GPL v2 or later.",
        "SPDX-License-Identifier: GPL-3.0-only",
    ),
    "lgpl": (
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "Distributed under the terms of the LGPL, version 3.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ),
    "bsd": (
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD-2-Clause",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the MPL 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "public-domain": (
        "This work is dedicated to the public domain under CC0 1.0.",
        "This is free and unencumbered software released into the public domain.",
    ),
    "all-rights-reserved": ("All rights reserved.", "Copyright, all rights reserved. No part may be reproduced without permission."),
}
#: Sentences with words of licences that grant none.
NEAR_MISSES = (
    "You need a driving license to work here.", "The license plate was lost in version 2.0 of the story.",
    "Terms of the public contract were released under pressure.", "The general public may use the library free of charge.",
    "The city of Apache Junction lies in Arizona.", "She studied at MIT and worked under the dean.",
    "All seats are reserved for guests.", "The work is in the public eye.", "Version 3 of the report was released.",
    "The software is distributed on a disk.", "A common attribution error in the general press.", "Redistribution of income and its use.",
)
UNKNOWN = "unknown"
#: Ordinary paragraphs taken from the corpus for training, at most.
FIT_PARAGRAPHS = 3_000
#: Share of a known notice's word groups that a paragraph must hold to confirm its family.
CONFIRM_SHARE = 0.5


@dataclass(frozen=True)
class LicenceModel:
    """Weights per word group and family, an intercept per family, and the least probability of a known family.

    A paragraph without any word of ``cues`` cannot be confirmed for any family.
    """

    families: tuple[str, ...]
    weights: dict[str, tuple[float, ...]]
    intercept: tuple[float, ...]
    least: float
    cues: tuple[str, ...]


def word_groups(text: str) -> set[str]:
    w = re.findall(r"[a-z0-9]+", text.lower())
    return {" ".join(w[i : i + n]) for n in (1, 2, 3) for i in range(len(w) - n + 1)}


def cue_words(groups: set[str], ordinary: list[str]) -> set[str]:
    """Words of which every paragraph that resembles a known notice holds at least one.

    To be confirmed, a paragraph must hold ``CONFIRM_SHARE`` of a notice's word
    ``groups``.  So for each notice words are taken, those rare in ordinary
    paragraphs first, until the groups without any of them fall short of that share.
    """
    seen = Counter(w for p in ordinary for w in set(re.findall(r"[a-z0-9]+", p.lower())))
    cues: set[str] = set()
    for known in sorted((word_groups(n) & groups for ns in NOTICES.values() for n in ns), key=len):
        while known and len(rest := [g.split() for g in known if cues.isdisjoint(g.split())]) >= CONFIRM_SHARE * len(known):
            held = Counter(w for g in rest for w in set(g))
            cues.add(min(sorted(held), key=lambda w: (seen[w] + 1) / held[w]))
    return cues


def train(ordinary: list[str], seed: int = 7) -> LicenceModel:
    """Fit the softmax regression and calibrate ``least`` on held-out paragraphs.

    Notices are varied by dropping words and by joining ordinary words before or after.
    L1 shrinkage keeps only word groups that tell families apart.
    """
    rng = np.random.default_rng(seed)
    names = (*NOTICES, UNKNOWN)
    padding = [w for p in ordinary[:200] for w in p.split()[:20]] or ["and"]
    rows: list[tuple[set[str], int]] = []
    for k, notices in enumerate(NOTICES.values()):
        for notice in notices:
            w = notice.split()
            for i in range(24):
                kept = w if i < 8 or len(w) < 6 else [x for x in w if rng.random() > 0.08]
                extra = [str(x) for x in rng.choice(padding, rng.integers(0, 12))] if i % 2 else []
                rows.append((word_groups(" ".join(extra + kept if i % 4 == 1 else kept + extra)), k))
    rows += [(word_groups(p), len(NOTICES)) for p in [*ordinary, *NEAR_MISSES * 8]]
    order = rng.permutation(len(rows))
    # Only word groups of the notices and near misses can carry weight.
    vocabulary = sorted(set().union(*(word_groups(t) for ts in (*NOTICES.values(), NEAR_MISSES) for t in ts)))
    column = {g: j for j, g in enumerate(vocabulary)}
    x = np.zeros((len(rows), len(vocabulary)), np.float32)
    y = np.zeros((len(rows), len(names)), np.float32)
    for i, r in enumerate(order):
        for g in rows[r][0]:
            if g in column:
                x[i, column[g]] = 1
        y[i, rows[r][1]] = 1
    fit = np.arange(len(rows)) % 5 != 0
    x_fit, y_fit, x_held, y_held = x[fit], y[fit], x[~fit], y[~fit]
    w, b = np.zeros((len(vocabulary), len(names)), np.float32), np.zeros(len(names), np.float32)

    def probability(x):
        z = x @ w + b
        e = np.exp(z - z.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    step = 4.0
    for _ in range(400):
        error = (probability(x_fit) - y_fit) / len(x_fit)
        w -= step * (x_fit.T @ error)
        b -= step * error.sum(0)
        w = np.sign(w) * np.maximum(np.abs(w) - step * 2e-5, 0)
    p, held_unknown = probability(x_held), y_held[:, -1] == 1
    wrong = p[held_unknown, :-1].max(1, initial=0)
    least = float(np.clip(max(0.5, wrong.max(initial=0) + 0.02), 0.5, 0.9))
    used = np.flatnonzero(np.abs(w).max(1) > 0)
    weights = {vocabulary[j]: tuple(map(float, w[j])) for j in used}
    return LicenceModel(names, weights, tuple(map(float, b)), least, tuple(sorted(cue_words(set(weights), ordinary))))


def _constant(value, schema: str) -> Column:
    """A nested constant, written as JSON so that the plan holds it once."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def scan_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Add ``licences`` to ``docs``: (paragraph, family, probability, similarity) of every notice found.

    A paragraph is a line of ``text``.  ``similarity`` is the largest share of a
    known notice's word groups that the paragraph holds; below one half the
    prediction is not confirmed and dropped.  NULL and empty texts have no notices.
    """
    groups = sorted(model.weights)
    # Word groups as Spark hashes them, so that rows need only compare numbers.
    named = docs.sparkSession.createDataFrame([(g,) for g in groups], "g string")
    hashed = dict(named.select("g", _hash_words(F.split("g", " "))).collect())
    vocabulary = _constant([hashed[g] for g in groups], "array<bigint>")
    weights = _constant([model.weights[g] for g in groups], "array<array<double>>")
    notices = [
        {"family": k, "groups": [hashed[g] for g in sorted(word_groups(n) & set(groups))]}
        for k, family in enumerate(model.families[:-1], 1)
        for n in NOTICES[family]
    ]
    notices = _constant([n for n in notices if n["groups"]], "array<struct<family int, groups array<bigint>>>")
    families = _constant(model.families, "array<string>")

    def found(text: Column) -> Column:
        w = F.array_remove(F.split(text, "[^a-z0-9]+"), "")
        return F.array_intersect(_grouped(w), vocabulary)

    def scores(hits: Column) -> Column:
        def score(start: Column, k: Column) -> Column:
            return F.aggregate(
                hits, start, lambda a, h: a + weights[(F.array_position(vocabulary, h) - 1).cast("int")][k]
            )

        return F.transform(_constant(model.intercept, "array<double>"), score)

    def prediction(p: Column) -> Column:
        top = F.array_max(p["scores"])
        total = F.aggregate(p["scores"], F.lit(0.0), lambda a, s: a + F.exp(s - top))
        best = F.array_position(p["scores"], top).cast("int")
        shares = F.transform(
            F.filter(notices, lambda n: n["family"] == best),
            lambda n: F.size(F.array_intersect(p["hits"], n["groups"])) / F.size(n["groups"]),
        )
        return F.struct(
            p["paragraph"].alias("paragraph"),
            families[best - 1].alias("family"),
            (1 / total).alias("probability"),
            F.coalesce(F.array_max(shares), F.lit(0.0)).alias("similarity"),
        )

    def is_sure(p: Column) -> Column:
        return (p["family"] != UNKNOWN) & (p["probability"] >= model.least) & (p["similarity"] >= CONFIRM_SHARE)

    def has_cue(text: Column) -> Column:
        return text.rlike(f"(?<![a-z0-9])(?:{'|'.join(model.cues)})(?![a-z0-9])")

    lower = F.lower(F.coalesce("text", F.lit("")))
    lines = F.transform(F.split(lower, "\n"), lambda t, i: F.struct((i + 1).alias("paragraph"), t.alias("text")))
    none = F.array().cast("array<struct<paragraph int, text string>>")
    out = docs.withColumn("_found", F.when(has_cue(lower), F.filter(lines, lambda p: has_cue(p["text"]))).otherwise(none))
    hits = F.transform("_found", lambda p: F.struct(p["paragraph"].alias("paragraph"), found(p["text"]).alias("hits")))
    out = out.withColumn("_found", F.filter(hits, lambda p: F.size(p["hits"]) > 0))
    scored = F.transform(
        "_found", lambda p: F.struct(p["paragraph"].alias("paragraph"), p["hits"].alias("hits"), scores(p["hits"]).alias("scores"))
    )
    out = out.withColumn("_found", scored)
    return out.withColumn("licences", F.filter(F.transform("_found", prediction), is_sure)).drop("_found")


def _hash_words(w: Column) -> Column:
    """Hash of the words of one group, from the hashes of its words."""
    return F.xxhash64(F.transform(w, lambda x: F.xxhash64(x)))


def _grouped(w: Column) -> Column:
    """Hashes of all words, pairs and triples of ``w``; NULL without words."""

    def groups(h: Column) -> Column:
        def of(n: int) -> Column:
            # Items are read by place: slice() copies the whole array each time.  Hashing skips the
            # NULLs behind the end, so groups cut off there repeat shorter ones.
            return F.transform(h, lambda x, i: F.xxhash64(F.array(x, *[F.get(h, i + k) for k in range(1, n)])))

        return F.when(F.size(h) > 0, F.concat(of(1), of(2), of(3)))

    # The word hashes are bound to a variable, else every group would compute them all again.
    return F.transform(F.array(F.transform(w, lambda x: F.xxhash64(x))), groups)[0]


def ordinary_paragraphs(docs: DataFrame, rows: int = FIT_PARAGRAPHS) -> list[str]:
    """At most ``rows`` paragraphs of the corpus that hold no notice, the same on every run."""
    # Only hashes are sorted; the texts of the chosen documents are read afterwards.
    docs = docs.where("text IS NOT NULL").select("text", F.xxhash64("doc_id", "text").alias("pick"))
    picks = [r.pick for r in docs.select("pick").orderBy("pick").limit(rows).collect()]
    short = F.filter(F.slice(F.split("text", "\n"), 1, 3), lambda line: F.length(line).between(1, 5_000))
    picked = docs.where(F.col("pick").isin(picks)).select("pick", short.alias("lines"))
    lines = [line for r in picked.dropDuplicates(["pick"]).orderBy("pick").collect() for line in r.lines]
    notices = [word_groups(n) for ns in NOTICES.values() for n in ns]

    def is_ordinary(groups: set[str]) -> bool:
        return all(len(groups & n) < CONFIRM_SHARE * len(n) for n in notices)

    return [x for x in lines if is_ordinary(word_groups(x))][:rows]


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices of every document, and the family of the first one."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    out = scan_licences(docs, train(ordinary_paragraphs(docs)))
    return out.select("doc_id", F.try_element_at("licences", F.lit(1))["family"].alias("licence"), "licences")
