"""Licence scan: which licence does each file of a source tree stand under?

Titles, standard notices and full texts of the public licences are compared with
lines, paragraphs, the comment that opens a file, and licence files as a whole,
by the cosine of TF-IDF vectors kept sparse as rows of (passage, term, weight).
A file with
a notice of its own has that licence.  Any other file inherits it from the
nearest directory above it that holds a licence file, found by joining the
directories' ancestor paths.
"""

from __future__ import annotations

import math
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hexloom.llm.text import ascii_lower

# Titles of the public licences and the notices that they ask to be put into files.
_GNU = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version."
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Apache License Version 2.0, January 2004",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": [
        "Released under the MIT License",
        "MIT License",
        "The MIT License (MIT)",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do "
        "so, subject to the following conditions:",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3",
        "GNU General Public License Version 3, 29 June 2007",
        "GNU General Public License v3.0",
        _GNU.format("General Public License", 3),
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2",
        "GNU General Public License Version 2, June 1991",
        "GNU General Public License v2.0",
        _GNU.format("General Public License", 2),
    ],
    "LGPL-3.0": [
        "Licensed under the GNU Lesser General Public License, version 3",
        "GNU Lesser General Public License Version 3, 29 June 2007",
        "GNU Lesser General Public License v3.0",
        _GNU.format("Lesser General Public License", 3),
    ],
    "LGPL-2.1": [
        "Licensed under the GNU Lesser General Public License, version 2.1",
        "GNU Lesser General Public License Version 2.1, February 1999",
        "GNU Lesser General Public License v2.1",
        _GNU.format("Lesser General Public License", 2.1),
    ],
    "AGPL-3.0": [
        "Licensed under the GNU Affero General Public License, version 3",
        "GNU Affero General Public License Version 3, 19 November 2007",
        "GNU Affero General Public License v3.0",
        _GNU.format("Affero General Public License", 3),
    ],
    "GPL-1.0": ["GNU General Public License Version 1, February 1989"],
    "LGPL-2.0": ["GNU Library General Public License Version 2, June 1991"],
    "MPL-1.1": ["Mozilla Public License Version 1.1"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License", "BSD 3-Clause License"],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License", "BSD 2-Clause License"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
        "this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
} | {
    f"CC-{code}-4.0": [
        f"Licensed under CC {code} 4.0",
        f"Creative Commons {name} 4.0 International License",
        f"Creative Commons {name} 4.0 International Public License",
        f"This work is licensed under a Creative Commons {name} 4.0 International License",
    ]
    for code, name in (
        ("BY", "Attribution"),
        ("BY-SA", "Attribution-ShareAlike"),
        ("BY-ND", "Attribution-NoDerivatives"),
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    )
}
TEXTS = Path(__file__).parent / "licence_texts"
"""Full texts, each in a file named after its licence."""


def known_notices() -> dict[str, list[str]]:
    """Every licence with its notices, its lines for machines and, where there is one, its full text."""
    known = {}
    for licence, notices in NOTICES.items():
        names = [licence, f"{licence}-only", f"{licence}-or-later"] if "GPL" in licence else [licence]
        known[licence] = notices + [f"SPDX-License-Identifier: {name}" for name in names]
        if (text := TEXTS / f"{licence}.txt").exists():
            known[licence].append(text.read_text())
    return known


SPEAKS_OF_LICENCE = r"licen[sc]e|\bspdx\b|mozilla public|creative commons|redistribution and use"
LEAST_COSINE = 0.7
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying)[^/]*$"


def _terms(line: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(line), F.lit(r"[0-9a-z]+(?:\.[0-9]+)?"), F.lit(0))


def _vectors(passages: DataFrame, idf: DataFrame, unknown: float, *key: str) -> DataFrame:
    """Unit vectors as rows ``(*key, term, weight)`` from rows ``(*key, terms)``; repeated terms count by their logarithm."""
    counts = passages.select(*key, F.explode("terms").alias("term")).groupBy(*key, "term").agg(F.count("*").alias("tf"))
    weight = (1 + F.log("tf")) * F.coalesce("idf", F.lit(unknown))
    weights = counts.join(F.broadcast(idf), "term", "left").withColumn("weight", weight)
    norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy(*key)))
    return weights.select(*key, "term", (F.col("weight") / norm).alias("weight"))


def classify_notices(spark: SparkSession, passages: DataFrame, notices: dict[str, list[str]]) -> DataFrame:
    """``(key, licence, cosine)``: the best licence of every distinct passage ``(key, terms)``; those under the limit are left out.

    A tie goes to the licence whose name comes first.
    """
    rows = [(licence, i, notice) for licence, texts in notices.items() for i, notice in enumerate(texts)]
    known = spark.createDataFrame(rows, "licence string, i int, notice string").select("licence", "i", _terms(F.col("notice")).alias("terms"))
    # Terms are weighed by how many licences use them; a term of none of them gets the highest weight.
    n = len(notices)
    idf = known.select("licence", F.explode("terms").alias("term")).distinct().groupBy("term").count()
    idf = idf.select("term", (F.log((n + 1.0) / (F.col("count") + 1.0)) + 1.0).alias("idf"))
    unknown = math.log(n + 1.0) + 1.0
    a = _vectors(passages.dropDuplicates(["key"]), idf, unknown, "key")
    b = _vectors(known, idf, unknown, "licence", "i")
    cosines = (
        a.join(F.broadcast(b.withColumnRenamed("weight", "other")), "term")
        .groupBy("key", "licence", "i")
        .agg(F.round(F.sum(F.col("weight") * F.col("other")), 9).alias("cosine"))
        .where(F.col("cosine") >= LEAST_COSINE)
    )
    best = F.min(F.struct((-F.col("cosine")).alias("order"), "licence"))
    return cosines.groupBy("key").agg(best.alias("best")).select("key", "best.licence", (-F.col("best.order")).alias("cosine"))


def _passages(files: DataFrame) -> DataFrame:
    """``(path, key, terms)`` for every passage that speaks of licences.

    Passages are lines, each two lines in a row, paragraphs, the comment that a
    file opens with, and licence files as a whole.
    """
    text = F.col("text")

    def speaks(s: Column) -> Column:
        return F.lower(s).rlike(SPEAKS_OF_LICENCE)

    lines = F.filter(F.split(text, r"\R"), lambda s: s.rlike("[0-9A-Za-z]"))
    pairs = F.zip_with("lines", F.slice("lines", F.lit(2), F.size("lines")), lambda a, b: F.concat_ws(" ", a, b))
    block = F.regexp_extract(text, r"(?s)\A(?:#![^\n]*\n|<\?\w+)?\s*(/\*.*?\*/|<!--.*?-->|\"{3}.*?\"{3})", 1)
    marked = F.split(text, r"(?m)^(?![ \t]*(?:#|//|;|--|%|\r?$))", 2)[0]
    whole = F.when(F.col("path").rlike(LICENCE_FILE), text).when(block != "", block).otherwise(marked)
    parts = F.concat("lines", pairs, F.split(text, r"\n[^0-9A-Za-z]*\n"), F.array(whole))
    return (
        files.where(F.col("path").isNotNull() & speaks(text))
        .select("path", "text", lines.alias("lines"))
        .select("path", F.explode(F.array_distinct(F.filter(parts, speaks))).alias("passage"))
        .select("path", _terms(F.col("passage")).alias("terms"))
        .select("path", F.md5(F.concat_ws(" ", "terms")).alias("key"), "terms")
    )


def _parent(path: Column) -> Column:
    """The directory of a path; the top directory is the empty text."""
    return F.regexp_extract(path, "^(.*)/[^/]*$", 1)


def scan_licences(spark: SparkSession, files: DataFrame, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """``(path, licence, found_in)`` for every row of ``files`` with columns ``path`` and ``text``.

    ``found_in`` is the path itself for a notice of the file's own, the
    directory whose licence file counts otherwise, and null with the licence
    when there is neither.  A licence file whose terms are not known still
    counts: what lies below it has no licence, rather than that of a directory
    further up.  Of several notices in one file or directory the clearest wins,
    then the one whose licence comes first by name.  Null or
    empty texts have no notice, a null path no directory; repeated rows are
    answered each.
    """
    stated = _passages(files)
    clearest = F.min(F.struct((-F.col("cosine")).alias("order"), "licence")).alias("best")
    own = stated.select("path", "key").join(classify_notices(spark, stated, notices or known_notices()), "key").groupBy("path").agg(clearest)

    licence_files = files.where(F.col("path").rlike(LICENCE_FILE) & F.col("text").rlike(r"\S")).select("path")
    holders = licence_files.join(own, "path", "left").groupBy(_parent(F.col("path")).alias("above")).agg(F.min("best").alias("best"))
    directories = files.select(_parent(F.col("path")).alias("directory")).where("directory IS NOT NULL").distinct()
    parts = F.split("directory", "/")
    ancestors = F.concat(
        F.array(F.lit("")),
        F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/")),
    )
    nearest = F.max_by(F.struct("above", "best.licence"), F.length("above")).alias("inherited")
    inherited = (
        directories.select("directory", F.explode(F.array_distinct(ancestors)).alias("above"))
        .join(holders, "above")
        .groupBy("directory")
        .agg(nearest)
    )
    return (
        files.select("path", _parent(F.col("path")).alias("directory"))
        .join(own, "path", "left")
        .join(inherited, "directory", "left")
        .select(
            "path",
            F.coalesce("best.licence", "inherited.licence").alias("licence"),
            F.when(F.col("best").isNotNull(), F.col("path")).otherwise(F.col("inherited.above")).alias("found_in"),
        )
    )
