import pkgutil
import textwrap

from pyspark.sql import functions as F

from sparkmine.llm import licenses
from sparkmine.llm.license_texts import LICENSE_TEXTS, MIT
from sparkmine.runtime import literal_table


def found(df, **known):
    return {(r["doc_id"], r["license_id"], r["scope"], r["occurrences"], r["first_line"]) for r in licenses.find_licenses(df, **known).collect()}


def test_copies_differ_in_case_punctuation_copyright_and_spelling(spark):
    copy = "Copyright (c) 2020 Someone\n\n" + MIT.upper().replace("SUBLICENSE", "SUBLICENCE").replace(",", " ")
    rows = [
        (1, copy), (2, MIT + " And more."), (3, "Some text.\nreleased under the mit licence\nReleased under the MIT License."),
        (4, "Licensed under CC BY-NC 4.0."), (5, None), (6, ""), (7, "Copyright 2020 Someone"), (None, "SPDX-License-Identifier: MIT"),
    ]
    docs = literal_table(spark, rows, "doc_id long, text string").withColumn("license_id", F.lit("own"))
    assert found(docs) == {
        (1, "MIT", "document", 1, 0), (3, "MIT", "line", 2, 2), (4, "CC-BY-NC-4.0", "document", 1, 0), (None, "MIT", "document", 1, 0),
    }
    assert found(docs.limit(0)) == set()


def wrapped(text, width):
    return "\n\n".join(textwrap.fill(" ".join(p.split()), width, break_long_words=False, break_on_hyphens=False) for p in text.split("\n\n"))


def test_licences_are_found_in_any_line_width_and_with_any_copyright_statement(spark):
    # The holders are made up for the test.
    statements = [
        "Copyright (c) 2020 Someone, Inc.", "Copyright 2019-2021 J. Doe <doe@example.org>. All rights reserved.", "© Some Company",
        "(c) 2020 Someone", "Copyright Someone and others\nAll rights reserved.", "Copyright (c) <year> <copyright holders>",
    ]
    rows, want = [], set()
    for name, text in LICENSE_TEXTS:
        copies = [wrapped(text, width) for width in range(40, 121, 5)]
        copies += [f"{s}\n\n{text}" for s in statements] + [" ".join(f"{s} {text}".split()) for s in statements]
        for copy in copies:
            want.add((len(rows), name))
            rows.append((len(rows), copy))
    got = {r[:2] for r in found(spark.createDataFrame(rows, "doc_id long, text string")) if r[2] == "document"}
    assert want - got == set()


def test_long_licences_and_file_headers_are_found(spark):
    # The files are made up for the test.
    apache = """# Copyright 2020 Someone
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     https://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software

import os
"""
    gpl = """/* frob.c - frobs
 * Copyright (C) 2020 Someone
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 */
int x;
"""
    mpl = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at http://mozilla.org/MPL/2.0/. */

int x;"""
    rows = [(1, apache), (2, gpl), (3, mpl), (4, "One\nparagraph.\n\nAnd\nanother.")]
    long = [("Apache-2.0", "Apache"), ("GPL-3.0", "GNU GENERAL"), ("LGPL-2.1", "GNU LESSER"), ("MPL-2.0", "Mozilla")]
    for i, (name, start) in enumerate(long):
        text = pkgutil.get_data("sparkmine.llm", f"licenses_full/{name}.txt").decode()
        assert text.strip().startswith(start)
        rows.append((10 + i, text))
    got = found(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r for r in got if r[0] < 10} == {(1, "Apache-2.0", "paragraph", 1, 3), (2, "GPL-2.0", "paragraph", 1, 3), (3, "MPL-2.0", "paragraph", 1, 1)}
    assert {r[:3] for r in got if r[2] == "document"} == {(10 + i, name, "document") for i, (name, _) in enumerate(long)}


def test_own_licences_replace_the_known_ones(spark):
    known = literal_table(spark, [("A", "Use it."), ("B", "use it"), ("C", None), ("D", "...")], "license_id string, text string")
    docs = literal_table(spark, [(1, "USE -- IT"), (2, "Released under the MIT License.")], "doc_id long, text string")
    assert found(docs, known=known) == {(1, "A", "document", 1, 0), (1, "B", "document", 1, 0)}


def test_documents_without_an_id_stay_apart(spark):
    known = literal_table(spark, [("A", "Use it.")], "license_id string, text string")
    texts = ["use it", "Use it!", "Use it!", "More.\nUse it.\nUse it."]
    docs = literal_table(spark, [(None, t) for t in texts] + [(1, "use it"), (1, "Use it!")], "doc_id long, text string")
    got = licenses.find_licenses(docs, known).select("doc_id", "scope", "occurrences", "first_line").collect()
    rows = sorted(map(tuple, got), key=str)
    assert rows == [(1, "document", 2, 0), (None, "document", 1, 0), (None, "document", 2, 0), (None, "line", 2, 2)]


def test_notices_of_the_corpus_match_a_plain_search(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    want = {r["doc_id"] for r in docs.select("doc_id", "text").collect() if "Released under the MIT License." in r["text"].split("\n")}
    assert want and {r[0] for r in found(docs) if r[1] == "MIT"} == want
