"""Licence notices in documents: a paragraph classifier with a check against licence templates.

One logistic unit for each licence family reads a paragraph's words and word pairs. The units are trained here, on the
families' usual notices with words lost or added, against sentences that only sound like one. A paragraph that sounds
like a licence but fits no family well enough is ``unknown``; that limit is calibrated on families left out of training.
Notices may be wrapped, or stand amid other text: lines are read alone, joined with those that follow, and in parts around
each word that notices use. The best fit of them counts, and a line may hold several notices. The family's own templates then confirm or doubt the prediction. Scoring uses built-in column functions only.
"""

from __future__ import annotations

import random
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlake.llm.staging import read_table

#: Usual notices and opening words of public licences, by family.
TEMPLATES = {
    "agpl": ["GNU Affero General Public License",
             "This program is licensed under the GNU Affero General Public License, version 3"],
    "apache": ["Licensed under the Apache License, Version 2.0",
               "you may not use this file except in compliance with the License"],
    "artistic": ["Artistic License",
                 "This package is distributed under the terms of the Artistic License 2.0"],
    "boost": ["Boost Software License",
              "Distributed under the Boost Software License, Version 1.0"],
    "bsd": ["Released under the BSD 3-Clause License", "Use of this source code is governed by a BSD-style license",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "cc-by": ["This work is licensed under a Creative Commons Attribution 4.0 International License", "Licensed under CC BY 4.0"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-nc-nd": ["Licensed under CC BY-NC-ND 4.0",
                    "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
    "cc-by-nc-sa": ["Licensed under CC BY-NC-SA 4.0",
                    "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "cc-by-nd": ["Licensed under CC BY-ND 4.0",
                 "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "cc0": ["Released under CC0 1.0", "dedicated to the public domain under CC0 by waiving all rights to the work worldwide"],
    "epl": ["Eclipse Public License",
            "made available under the terms of the Eclipse Public License 2.0"],
    "eupl": ["Licensed under the European Union Public Licence, version 1.2"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3", "Released under the GNU GPL v3", "GNU General Public License, version 2",
            "you can redistribute it and/or modify it under the terms of the GNU General Public License"],
    "isc": ["Released under the ISC License",
            "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"],
    "lgpl": ["GNU Lesser General Public License",
             "This library is licensed under the GNU Lesser General Public License, version 2.1"],
    "mit": ["Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "mpl": ["Mozilla Public License",
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "odbl": ["Open Database License",
             "This database is made available under the Open Database License", "available under the ODbL 1.0 license"],
    "ofl": ["SIL Open Font License",
            "This Font Software is licensed under the SIL Open Font License, Version 1.1"],
    "reserved": ["All rights reserved", "Copyright 2020 the authors. All rights reserved."],
    "unlicense": ["This is free and unencumbered software released into the public domain", "Released under the Unlicense"],
    "zlib": ["Released under the zlib License",
             "provided as-is, without any express or implied warranty; permission is granted to anyone to use this software"],
}
#: Short identifiers that files name a licence by; some families have two.
IDENTIFIERS = {
    "agpl": "AGPL-3.0-only", "apache": "Apache-2.0", "artistic": "Artistic-2.0", "boost": "BSL-1.0", "bsd": "BSD-3-Clause",
    "cc-by": "CC-BY-4.0", "cc-by-nc": "CC-BY-NC-4.0", "cc-by-nc-nd": "CC-BY-NC-ND-4.0", "cc-by-nc-sa": "CC-BY-NC-SA-4.0",
    "cc-by-nd": "CC-BY-ND-4.0", "cc-by-sa": "CC-BY-SA-4.0", "cc0": "CC0-1.0", "epl": "EPL-2.0", "eupl": "EUPL-1.2",
    "gpl": "GPL-2.0-only GPL-3.0-or-later", "isc": "ISC", "lgpl": "LGPL-2.1-only LGPL-3.0-or-later", "mit": "MIT", "mpl": "MPL-2.0", "odbl": "ODbL-1.0",
    "ofl": "OFL-1.1", "unlicense": "Unlicense", "zlib": "Zlib",
}
NOTICES = {f: [*ts, *(f"SPDX-License-Identifier: {x}" for x in IDENTIFIERS.get(f, "").split())] for f, ts in TEMPLATES.items()}
#: Sentences that share words with notices but grant or reserve nothing.
OTHERS = ["He lost his driving license last year", "The right to vote is reserved to citizens of full age",
          "Ask for permission before you leave the room", "The public library is open to all readers",
          "A software version of the game was released in spring", "The general public may visit the work free of charge",
          "Terms of trade got worse", "She has a licence to teach in all public schools", "All seats are reserved tonight"]
#: Words of which every notice has at least one; other paragraphs aren't scored.
CUES = r"licen[cs]|rights|copyright|permission|redistribut|cc0|gpl|\bcc by\b|creative commons|public domain"
#: Single words that are such a cue or end one.
CUE_WORD = r"licen[cs]|rights|copyright|permission|redistribut|cc0|gpl|^(?:by|commons|domain)$"
GRAM_SPLIT = r"[^a-z0-9]+"
EPOCHS = 25
CONFIRMED_FROM = 0.6
#: The limit for unknown families is set in so many rounds; each leaves out every so many-th family.
FOLDS = 4
#: A version in the words of a notice; the 3 in "3 clause" is none.
VERSION = r"(?:\b|v)([1-9])(?: (\d))?\b(?! clause)"
#: No template has more words.
LONGEST = 20
#: Parts of a line are so many words long; the shortest that holds a notice fits it best.
PARTS = (5, 10, LONGEST)
#: The rest of a version that a part of a line breaks off.
REST_OF_VERSION = r"^(?:(?:version|v|v?\d+)\b ?)+"


def _grams(text: str) -> list[str]:
    words = [w for w in re.split(GRAM_SPLIT, text.lower()) if w]
    return sorted({*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))})


def _variants(text: str, draw: random.Random, count: int = 12) -> list[list[str]]:
    """The notice itself, and copies that lost a few words, name other versions or stand among other words."""
    words, noise = text.split(), " ".join(OTHERS).split()
    out = [text]
    for _ in range(count):
        kept = [re.sub(r"\d", lambda _: str(draw.randrange(1, 5)), w) if draw.random() < 0.5 else w
                for w in words if draw.random() > 0.08]
        out.append(" ".join([*draw.sample(noise, draw.randrange(4)), *kept, *draw.sample(noise, draw.randrange(4))]))
    return [_grams(t) for t in out]


def _fit(texts: dict[str, list[list[str]]], plain: list[list[str]], draw: random.Random) -> dict[str, dict[str, float]]:
    """A sparse logistic unit for each family, by stochastic steps with decay; the bias is the weight of the empty word."""
    grams = ["", *sorted({g for t in (*plain, *(t for ts in texts.values() for t in ts)) for g in t})]
    at = {g: k for k, g in enumerate(grams)}
    rows = [(np.array([0, *(at[g] for g in t)]), np.array([f == k for f in texts], float))
            for k, ts in (*texts.items(), ("", plain)) for t in ts]
    weights = np.zeros((len(grams), len(texts)))
    for epoch in range(EPOCHS):
        draw.shuffle(rows)
        for places, is_family in rows:
            off = is_family - 1 / (1 + np.exp(-np.clip(weights[places].sum(0), -30, 30)))
            weights[places] += np.where(np.abs(off) > 0.01, off, 0) * 0.3 / (1 + epoch / 8)
    return {f: {g: float(w) for g, w in zip(grams, weights[:, k]) if abs(w) > 0.02} for k, f in enumerate(texts)}


def _probability(weights: dict[str, float], grams: list[str]) -> float:
    return float(1 / (1 + np.exp(-np.clip(weights.get("", 0.0) + sum(weights.get(g, 0.0) for g in grams), -30, 30))))


@lru_cache(1)
def trained() -> tuple[dict[str, dict[str, float]], float]:
    """Each family's weights, and the probability below which a notice counts as unknown.

    That limit lies halfway between the weakest notice of a known family and the notices of each family as units see
    them that were trained without it, but never below one half.
    """
    draw = random.Random(5)
    texts = {f: [v for t in ts for v in _variants(t, draw)] for f, ts in NOTICES.items()}
    plain = [v for t in OTHERS for v in _variants(t, draw, 3)]
    units = _fit(texts, plain, draw)
    own = sorted(_probability(units[f], _grams(t)) for f, ts in NOTICES.items() for t in ts)
    strange = []
    for k in range(FOLDS):
        left_out = sorted(texts)[k::FOLDS]
        others = _fit({f: v for f, v in texts.items() if f not in left_out}, plain, draw)
        strange += [max(_probability(u, _grams(t)) for u in others.values()) for f in left_out for t in NOTICES[f]]
    strange.sort()
    return units, max(0.5, (own[0] + strange[len(strange) // 2]) / 2)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), GRAM_SPLIT), "")


def _parts(line: Column) -> Column:
    """Every part of a line that is as long as ``PARTS`` says and holds a cue word, as structs like those of ``_windows``."""
    size, whole = F.size(line), lambda n: F.lit(n).cast("int")
    hits = F.filter(F.transform(line, lambda w, i: F.when(w.rlike(CUE_WORD), i)), lambda i: i.isNotNull())
    parts = []
    for n in PARTS:
        starts = F.array_distinct(F.flatten(F.transform(F.when(size > n, hits).otherwise(F.array().cast("array<int>")), lambda i: F.sequence(
            F.greatest(whole(0), i - whole(n - 1)), F.least(i, size - whole(n))))))
        parts.append(F.transform(starts, lambda i, n=n: F.struct(
            whole(0).alias("more"), i.alias("first"), (i + whole(n - 1)).alias("final"), F.lit(True).alias("part"), F.slice(line, i + 1, n).alias("words"),
            F.regexp_extract(F.array_join(F.slice(line, i + 1 + n, 3), " "), REST_OF_VERSION, 0).alias("rest"))))
    return F.concat(*parts)


def _windows(docs: DataFrame) -> DataFrame:
    """(id, copy, begin, end, part, words, rest) for each line of ``docs`` (id, text), run of lines and part of a line with a cue word.

    A run ends at a line without words, and is long enough for any template that begins in its first line and ends in its
    last. ``begin`` and ``end`` are its first and last word, as line and place in that line. ``rest`` is what follows of a
    version. ``copy`` tells different texts with one id apart.
    """
    words = F.transform(F.split("text", "\n"), _words)
    held = docs.filter(F.regexp_replace(F.lower("text"), GRAM_SPLIT, " ").rlike(CUES)).select("id", F.xxhash64("text").alias("copy"), words.alias("lines"))
    short = held.withColumn("short", F.transform("lines", lambda x: F.slice(x, 1, LONGEST)))
    each = short.select("id", "copy", F.explode(F.transform("lines", lambda x, i: F.struct(
        i.alias("paragraph"), x.alias("line"), F.slice("short", i + 2, LONGEST).alias("next")))).alias("at")).select("id", "copy", "at.*")
    whole = lambda n: F.lit(n).cast("int")
    reach = F.aggregate("next", F.struct(whole(0).alias("lines"), whole(0).alias("words"), F.lit(True).alias("open")), lambda t, x: F.struct(
        (t["lines"] + (t["open"] & (F.size(x) > 0) & (t["words"] < LONGEST)).cast("int")).alias("lines"),
        (t["words"] + F.size(x)).alias("words"), (t["open"] & (F.size(x) > 0)).alias("open")))["lines"]
    before = F.greatest(whole(0), F.size("line") - whole(LONGEST))
    tail = F.slice("line", before + 1, LONGEST)
    runs = F.transform(F.sequence(whole(0), reach), lambda k: F.struct(
        k.alias("more"), F.when(k == 0, whole(0)).otherwise(before).alias("first"),
        (F.when(k == 0, F.size("line")).otherwise(F.size(F.get("next", k - 1))) - whole(1)).alias("final"), F.lit(False).alias("part"),
        F.when(k == 0, F.col("line")).otherwise(F.concat(tail, F.flatten(F.slice("next", F.lit(1), k)))).alias("words"), F.lit("").alias("rest")))
    return each.filter(F.size("line") > 0).select("id", "copy", "paragraph", F.explode(F.concat(runs, _parts(F.col("line")))).alias("run")).select(
        "id", "copy", F.struct(F.col("paragraph").alias("line"), F.col("run.first").alias("word")).alias("begin"),
        F.struct((F.col("paragraph") + F.col("run.more")).alias("line"), F.col("run.final").alias("word")).alias("end"),
        "run.part", "run.words", "run.rest").filter(F.array_join("words", " ").rlike(CUES))


def licence_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per line, run of lines or part of a line that reads like a licence notice.

    Columns: the id, ``paragraph`` (its first line, from 0), ``family`` (or ``unknown``), ``version`` (empty if none is
    named), ``probability``, ``likeness`` (the
    share of the family's nearest template that the paragraph has) and ``confirmed``. A null or empty text has none.
    Rows that repeat an id and a text give one row for each notice. Ties go to the first family by name. A part of a line
    counts only if it is confirmed.
    """
    spark = docs.sparkSession
    units, limit = trained()
    weights = F.broadcast(spark.createDataFrame(
        [(g, *(u.get(g, 0.0) for u in units.values())) for g in sorted({g for u in units.values() for g in u} - {""})],
        ", ".join(["gram string", *(f"`{f}` double" for f in units)])))
    templates = F.create_map(*[x for f, ts in NOTICES.items() for x in (F.lit(f), F.array(*[
        F.array(*map(F.lit, _grams(t))) for t in ts]))])
    place = ["id", "copy", "begin", "end", "part", "version"]
    line = F.concat_ws(" ", F.array_join("words", " "), "rest")
    version = F.concat_ws(".", *(F.nullif(F.regexp_extract(line, VERSION, k), F.lit("")) for k in (1, 2)))
    grams = _windows(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))).withColumn("version", version).select(
        *place, F.array_distinct(F.concat("words", F.zip_with(
            "words", F.slice("words", 2, 1 << 30), lambda a, b: F.concat_ws(" ", a, b)))).alias("grams"))
    scored = (grams.select(*place, "grams", F.explode("grams").alias("gram")).join(weights, "gram")
              .groupBy(*place, "grams").agg(*(F.sum(f"`{f}`").alias(f) for f in units))
              .select(*place, "grams", F.array_min(F.array(*(F.struct(
                  (-1 / (1 + F.exp(-F.col(f"`{f}`") - u.get("", 0.0)))).alias("p"), F.lit(f).alias("family")) for f, u in units.items()))).alias("best")))
    common = lambda t: F.size(F.array_intersect(t, F.col("grams")))
    of = templates[F.col("best.family")]
    confirmed = (F.col("run.probability") >= limit) & (F.col("run.likeness") >= CONFIRMED_FROM)
    fits = scored.filter(F.col("best.p") <= -0.2).select("id", "copy", "part", F.struct(
        (-F.array_max(F.transform(of, lambda t: 2 * common(t) / (F.size(t) + F.size("grams"))))).alias("fit"),
        (F.col("end.line") - F.col("begin.line")).alias("more"), "begin", "end", "version", F.col("best.family").alias("family"),
        (-F.col("best.p")).alias("probability"), F.array_max(F.transform(of, lambda t: common(t) / F.size(t))).alias("likeness")).alias("run")).filter(
            ~F.col("part") | confirmed)
    # of runs that overlap, the one that fits its template best stays
    runs = fits.groupBy("id", "copy").agg(F.array_sort(F.collect_list("run")).alias("runs")).select("id", F.explode(F.aggregate(
        "runs", F.slice("runs", 1, 0), lambda kept, x: F.when(F.exists(kept, lambda y: (y["begin"] <= x["end"]) & (
            x["begin"] <= y["end"])), kept).otherwise(F.concat(kept, F.array(x))))).alias("run")).select("id", "run.*")
    known = F.col("probability") >= limit
    return runs.select(F.col("id").alias(id_col), F.col("begin.line").alias("paragraph"), F.when(known, F.col("family")).otherwise("unknown").alias("family"), "version",
                       "probability", "likeness", (known & (F.col("likeness") >= CONFIRMED_FROM)).alias("confirmed"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the stored documents."""
    return licence_notices(read_table(spark, data_dir, "documents"))
