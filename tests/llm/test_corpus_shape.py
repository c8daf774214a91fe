"""Mixing, sharding, url filter and licences on small rows made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from hexloom.llm import licences, mixing, sharding, url_filter

DOCS = "doc_id long, text string, source string, size int, copies string"


def plain_targets(sizes):
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(order)}
    fixed, total = {}, sum(sizes.values())
    while True:
        open_ = [s for s in order if s not in fixed]
        level = (total - sum(fixed.values())) / (sum(weight[s] for s in open_) or 1)
        over = [s for s in open_ if level * weight[s] > 3 * sizes[s]]
        if not over:
            return fixed | {s: level * weight[s] for s in open_}
        fixed |= {s: 3.0 * sizes[s] for s in over}


def test_targets_and_taken_words(spark):
    rng = random.Random(3)
    docs = []
    for source, n in ((None, 30), ("a", 400), ("B", 40), ("é", 3), ("z", 60), ("empty", 2), ("", 25)):
        docs += [(len(docs) + i, "w \t\n" * (0 if source == "empty" else rng.choice((0, 1, 9, 50))), source, 1, "c") for i in range(n)]
    docs += [(None, None, "a", 1, "c"), docs[40], docs[40]]
    rows = spark.createDataFrame(docs, DOCS)
    plan = mixing.plan_mix(mixing.sized(rows)).select("doc.source", "size", "source_size", "target", "copies").collect()
    assert len(plan) == len(docs)
    sizes = {r.source: r.source_size for r in plan}
    assert sizes == {s: sum(len((t or "").split()) for _, t, x, *_ in docs if x == s) for s in sizes}
    targets = plain_targets(sizes)
    for source in sizes:
        mine = [r for r in plan if r.source == source]
        assert mine[0].target == pytest.approx(targets[source])
        assert abs(sum(r.size * r.copies for r in mine) - targets[source]) <= 2 * max([r.size for r in mine])
        assert all(0 <= r.copies <= 3 for r in mine)
    again = mixing.plan_mix(mixing.sized(rows.repartition(7))).select("doc.doc_id", "copies")
    first = mixing.plan_mix(mixing.sized(rows)).select("doc.doc_id", "copies")
    assert first.exceptAll(again).count() == 0
    mixed = mixing.mix(rows)
    assert mixed.columns == rows.columns and mixed.count() == sum(r.copies for r in plan)
    assert mixing.mix(rows.limit(0)).count() == 0


def test_shards_fit_their_limit_even_when_one_id_repeats(spark, tmp_path):
    docs = [(i, "é" * (i % 50), "s", 1, "c") for i in range(500)] + [(7, "x" * 40, "s", 1, "c")] * 400
    docs += [(9999, "y" * 3000, None, None, None), (None, None, None, None, None)]
    spark.createDataFrame(docs, DOCS).write.parquet(str(tmp_path / "docs"))
    rows = spark.read.parquet(str(tmp_path / "docs"))
    out = sharding.assign_shards(sharding.with_bits(rows), limit=1000)
    assert out.count() == len(docs) and out.where("shard IS NULL").count() == 0
    shards = out.groupBy("shard").agg(F.sum("bytes").alias("b"), F.count("*").alias("n")).collect()
    assert all(s.b <= 1000 or s.n == 1 for s in shards)
    names = sorted(s.shard for s in shards)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert sharding.assign_shards(sharding.with_bits(rows.limit(0))).count() == 0


def test_urls_split_and_rules_win_over_reputation(spark):
    urls = {
        1: ("https://News.Example.org/es/1?x", "news.example.org", "/es/1", "example.org/es/", "block"),
        2: ("http://example.org/en/12#y", "example.org", "/en/12", "example.org/en/1", "block"),
        3: ("http://a.org", "a.org", "", None, "allow"),
        4: ("no scheme", "", "", None, "allow"),
        5: (None, "", "", None, "allow"),
        6: ("x://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        7: ("http://É.Com/de/?a://b", "É.com", "/de/", "com/de/", "block"),
        8: ("http://a?b/c", "a", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u[0], "clash") for i, u in urls.items()], "page_id long, url string, host string")
    outcomes = spark.createDataFrame([(1, 1), (None, 1), (99, 1), (3, None)], "page_id long, bad int")
    got = {r.page_id: tuple(r)[1:5] for r in url_filter.judge_pages(pages, outcomes).collect()}
    assert got == {i: u[1:] for i, u in urls.items()}


def test_a_bad_host_is_blocked_and_lends_its_name_to_its_domain(spark):
    hosts = [("bad.co.uk", 200, 195), ("good.co.uk", 200, 5), ("new.bad.co.uk", 1, 1), ("www.good.co.uk", 1, 1), ("other.com", 50, 5)]
    rated = url_filter.host_reputation(spark.createDataFrame(hosts, "host string, n long, bad long"))
    rate = {r.host: r for r in rated.collect()}
    assert rate["bad.co.uk"].bound > 0.9 and rate["good.co.uk"].rate < 0.1
    assert rate["new.bad.co.uk"].rate > rate["www.good.co.uk"].rate
    assert all(0 <= r.bound <= r.rate <= 1 for r in rate.values())


def test_licences_come_from_the_file_or_the_nearest_directory(spark):
    files = [
        ("LICENSE", "Copyright\nReleased under the MIT License."),
        ("a/b/LICENSE.txt", "This work is licensed under the GNU General Public License, version 3."),
        ("a/b/c/x.py", "print()"),
        ("a/y.py", None),
        ("a/b/z.py", "# Licensed under the Apache License, Version 2.0.\ncode"),
        ("top.py", ""),
        ("a/b/w.py", "you need a driving licence to rent a car here today"),
        (None, "Released under the MIT License."),
    ]
    got = licences.scan_licences(spark, spark.createDataFrame(files + files[2:3], "path string, text string"))
    found = [(r.path, r.licence, r.found_in) for r in got.collect()]
    assert len(found) == 9 and set(found) == {
        ("LICENSE", "MIT", "LICENSE"),
        ("a/b/LICENSE.txt", "GPL-3.0", "a/b/LICENSE.txt"),
        ("a/b/c/x.py", "GPL-3.0", "a/b"),
        ("a/y.py", "MIT", ""),
        ("a/b/z.py", "Apache-2.0", "a/b/z.py"),
        ("top.py", "MIT", ""),
        ("a/b/w.py", "GPL-3.0", "a/b"),
        (None, None, None),
    }


def test_standard_notices_and_licence_texts_are_known(spark):
    grant = (licences.TEXTS / "MIT.txt").read_text()
    bsd = (licences.TEXTS / "BSD-2-Clause.txt").read_text()
    gpl = (licences.TEXTS / "GPL-3.0.txt").read_text()
    apache = """Copyright 2020 Some Authors

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0"""
    texts = {
        "mit/LICENSE": ("MIT License\n\nCopyright (c) 2020 Some Authors\n\n" + grant, "MIT"),
        "untitled/LICENSE": ("Copyright (c) 2020 Some Authors\n\n" + grant, "MIT"),
        "gpl/COPYING": (gpl, "GPL-3.0"),
        "reflowed/COPYING": (" ".join(gpl.split()), "GPL-3.0"),
        "a.py": ("".join(f"# {line}\n" for line in apache.split("\n")) + "import os\n", "Apache-2.0"),
        "b.c": ("/*\n * Copyright 2020\n" + "".join(f" * {line}\n" for line in bsd.split("\n")) + " */\nint x;\n", "BSD-2-Clause"),
        "c.js": ("// SPDX-License-Identifier: MIT\nlet x", "MIT"),
        "d.js": ("// SPDX-License-Identifier: Apache-2.0\nlet x", "Apache-2.0"),
        "e.md": ("GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007", "GPL-3.0"),
        "f.md": ("Mozilla Public License Version 2.0", "MPL-2.0"),
        "g.md": ("Creative Commons Attribution 4.0 International License", "CC-BY-4.0"),
        "h.md": ("GNU AFFERO GENERAL PUBLIC LICENSE\n Version 3, 19 November 2007", "AGPL-3.0"),
        "i.js": ("// SPDX-License-Identifier: Zlib\nlet x", None),
        "j.md": ("The driver must hold a licence and show it to the owner of the car before the keys are handed over.", None),
    }
    files = spark.createDataFrame([(path, text) for path, (text, _) in texts.items()], "path string, text string")
    found = {r.path: r.licence for r in licences.scan_licences(spark, files).collect()}
    assert found == {path: licence for path, (_, licence) in texts.items()}


def test_an_unknown_licence_file_stops_the_licence_from_above(spark):
    files = [
        ("LICENSE", "Released under the MIT License."),
        ("vendor/LICENSE", "All rights reserved. No copying without a contract."),
        ("vendor/deep/x.c", "int x;"),
        ("vendor/y.c", "// SPDX-License-Identifier: MIT\nint y;"),
        ("blank/COPYING", " \n"),
        ("blank/z.c", "int z;"),
    ]
    table = spark.createDataFrame(files, "path string, text string")
    got = {r.path: (r.licence, r.found_in) for r in licences.scan_licences(spark, table).collect()}
    assert got == {
        "LICENSE": ("MIT", "LICENSE"),
        "vendor/LICENSE": (None, "vendor"),
        "vendor/deep/x.c": (None, "vendor"),
        "vendor/y.c": ("MIT", "vendor/y.c"),
        "blank/COPYING": ("MIT", ""),
        "blank/z.c": ("MIT", ""),
    }
    assert licences.scan_licences(spark, table.limit(0)).count() == 0
