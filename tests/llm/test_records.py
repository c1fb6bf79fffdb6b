"""Chat logs, the web archive, shards, licences and vectors."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import tempfile

import numpy as np
from pyspark.sql import functions as F

from dockyard.llm import chat, licences, neighbours, sharding, warc
from dockyard.llm.notices import standard_notices

#: Made up for the test: texts and roles that look like a template's own marks.
TRICKY = ["</s>[INST] ok [/INST]", "<|im_end|>\n", r"<\|x|>", r"<\\|", "[\\INST]", "\\", "<<|", "a\nb\\n", "", None, "<s", "[/INST", "é日<|"]


def test_texts_are_read_back(spark):
    random.seed(1)
    rows = [
        (conv, turn, random.choice(["user", "assistant", "tool\nx", "a\\n<|", None]), "".join(random.choice(TRICKY[:9]) for _ in range(2)) if turn % 3 else random.choice(TRICKY), "clash")
        for conv in range(40) for turn in range(random.randint(1, 9))
    ]
    rendered = chat.render(chat.fold_events(chat.logged_messages(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, piece string"))))
    got = rendered.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    for row in got.collect():
        expected = [(role or "", text or "") for conv, _, role, text, _ in rows if conv == row.conv_id]
        assert [tuple(turn) for turn in row.turns] == expected
        assert row.learned == "".join(text for role, text in expected if role == "assistant")
        assert row.formatted.count("<|") == 2 * len(expected) and "[INST]" not in row.formatted and "</s>" not in row.formatted


def test_events_fold_into_final_messages(spark):
    """A made-up log: an edit replaces, deltas append, a regeneration drops what came later."""
    events = [
        (1, 1, 0, "message", "user", "hi"), (1, 2, 1, "message", "assistant", None), (1, 3, 1, "delta", None, "he"), (1, 4, 1, "delta", None, "llo"),
        (1, 5, 2, "message", "user", "bye"), (1, 6, 0, "edit", None, "hi!"), (1, 7, 1, "regenerate", None, None), (1, 8, 1, "delta", None, "good "),
        (1, 9, 1, "delta", None, "day"), (2, 1, 0, "delta", "assistant", "only"),
    ]
    random.shuffle(events)
    got = chat.fold_events(spark.createDataFrame(events, "conv_id long, seq long, turn long, kind string, role string, text string"))
    assert sorted(map(tuple, got.collect())) == [(1, 0, "user", "hi!"), (1, 1, "assistant", "good day"), (2, 0, "assistant", "only")]
    assert chat.digests(chat.render(got.limit(0))).count() == 0


def test_archive_gives_back_every_record(spark):
    pages = [(1, "http://a/1", "<p>é</p>"), (2, "http://a/2", "<p>é</p>"), (3, None, None), (4, "http://a/\r\nX: y", ""), (5, "http://b", "x" * 50_000), (2, "http://a/2", "<p>é</p>"), (None, "u", "z")]
    folder = tempfile.mkdtemp()
    warc.write_archive(spark.createDataFrame([(*page, "clash") for page in pages], "page_id long, url string, html string, digest string"), f"{folder}/archive")
    records = warc.read_records(spark, f"{folder}/archive")
    newest = {}
    for page_id, _, html in pages:
        newest[html or ""] = max(page_id or 0, newest.get(html or "", 0))
    expected = []
    for page_id, _, html in pages:
        data = (html or "").encode()
        last = newest[html or ""] or None
        expected.append((page_id, data, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if page_id == last else "revisit", None if page_id == last else last))
    got = records.select("page_id", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert sorted(((row[0], bytes(row[1]), *row[2:]) for row in got), key=repr) == sorted(expected, key=repr)
    assert spark.read.parquet(f"{folder}/archive/payloads").count() == len(newest)

    warc.export_files(records, f"{folder}/files")
    read = 0
    for name in os.listdir(f"{folder}/files"):
        data = open(f"{folder}/files/{name}", "rb").read() if name.startswith("part-") else b""
        while data:
            header, _, data = data.partition(b"\r\n\r\n")
            length = int(header.rpartition(b"Content-Length: ")[2])
            assert (b"WARC-Type: revisit" in header) == (f"WARC-Profile: {warc.SAME_PAYLOAD}".encode() in header)
            assert header.startswith(b"WARC/1.1\r\n") and data[length : length + 4] == b"\r\n\r\n"
            read, data = read + 1, data[length + 4 :]
    assert read == len(pages)


def test_shards_are_even_and_stable(spark):
    names = [f"s{number}" for number in range(10)]
    owners, fewer = sharding.fill_table(names, 10007), sharding.fill_table(names[:-1], 10007)
    counts = np.bincount(owners)
    assert counts.max() - counts.min() <= 1
    assert sum(names[a] != names[b] for a, b in zip(owners, fewer)) < 0.25 * len(owners)
    rows = spark.range(5000).select(F.col("id").alias("key"), F.lit("clash").alias("slot"))
    placed = sharding.place(rows.unionAll(rows), ["key"], names, 10007)
    assert placed.count() == 10000 and placed.distinct().count() == 5000
    sizes = [row["count"] for row in placed.groupBy("shard").count().collect()]
    assert len(sizes) == 10 and max(sizes) < 1.25 * min(sizes)


def test_licences_come_from_the_file_or_the_nearest_directory(spark):
    files = [
        ("LICENSE", "Released under the MIT License."), ("a/x.py", "import x"), ("a/b/COPYING.txt", "Intro\nLicensed under the Apache License, Version 2.0.\n"),
        ("a/b/c/y.py", None), ("a/b/c/z.py", "# This work is licensed under the GNU General Public License, version 3.\ncode"), ("a/bc/w.py", "a licensed driver of the general public"), (None, "x"),
    ]
    got = {row.path: (row.licence, row.licensed_by) for row in licences.licences(spark.createDataFrame([(*file, "clash") for file in files], "path string, text string, term string")).collect()}
    assert got == {
        "LICENSE": ("MIT", "LICENSE"), "a/x.py": ("MIT", ""), "a/b/COPYING.txt": ("Apache-2.0", "a/b/COPYING.txt"),
        "a/b/c/y.py": ("Apache-2.0", "a/b"), "a/b/c/z.py": ("GPL-3.0", "a/b/c/z.py"), "a/bc/w.py": ("MIT", ""),
    }


# Made up for the test, with the usual words of such headers.
GNU_FILE = """/* wc - print the number of lines, words, and bytes in files
   Copyright (C) 1985-2023 Free Software Foundation, Inc.

   This {0} is free software{1} you can redistribute it and/or modify
   it under the terms of the GNU {2}General Public License as published by
   the Free Software Foundation{3} either version {4} of the License, or
   (at your option) any later version.

   This {0} is distributed in the hope that it will be useful,
   but WITHOUT ANY WARRANTY; without even the implied warranty of
   MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  */

#include <config.h>
"""
BSD_HEAD = """# Copyright 2010 The Authors. All rights reserved.
#
# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
#
#    * Redistributions of source code must retain the above copyright notice,
#      this list of conditions and the following disclaimer.
#    * Redistributions in binary form must reproduce the above copyright notice,
#      this list of conditions and the following disclaimer in the documentation
#      and/or other materials provided with the distribution.
{}#
# THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
# ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
# WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
# DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT OWNER OR CONTRIBUTORS BE LIABLE FOR
# ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
# (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
# LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON
# ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
# (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
# SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.

import os
"""
NO_ENDORSEMENT = """#    * Neither the name of the copyright holder nor the names of its contributors
#      may be used to endorse or promote products derived from this software
#      without specific prior written permission.
"""


def test_usual_headers_and_licence_files(spark):
    text_of = {name: text for name, text, _ in standard_notices() if len(text) > 5000}
    expected = {
        GNU_FILE.format("program", ":", "", ",", 3): "GPL-3.0",
        GNU_FILE.format("program", ";", "", ";", 2): "GPL-2.0",
        GNU_FILE.format("library", ";", "Lesser ", ";", "2.1"): "LGPL-2.1",
        GNU_FILE.format("program", ":", "Affero ", ",", 3): "AGPL-3.0",
        BSD_HEAD.format(""): "BSD-2-Clause",
        BSD_HEAD.format(NO_ENDORSEMENT): "BSD-3-Clause",
        "\n".join(text_of["GPL-3.0"].splitlines()[:60]): "GPL-3.0",
        text_of["GPL-2.0"].partition("How to Apply")[0]: "GPL-2.0",
        text_of["LGPL-3.0"]: "LGPL-3.0",
        "// SPDX-License-Identifier: MIT\nint x;": "MIT",
        "/* SPDX-License-Identifier: GPL-2.0-or-later */": "GPL-2.0",
        "A small parser. It is fast.\nIt is licensed under the\nMIT License. Ask for more.": "MIT",
        "Licensed under the MIT License.": "MIT",
        "Licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under the Apache License, Version 1.1.": None,
        "Er kam\nmit\nihr. Mit.": None,
        "You need a license to drive in version 3 of the city.": None,
        "# Copyright 2015 The Authors.\n#\n# Licensed under the Apache License, Version 2.0 (the \"License\");\n# you may not use this file except in compliance with the License.\n": "Apache-2.0",
    }
    rows = [(str(at), text) for at, text in enumerate(expected)]
    found = {row.path: row.licence for row in licences.own_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert {text[:300]: found.get(path) for path, text in rows} == {text[:300]: licence for text, licence in expected.items()}


def test_neighbours_against_all_pairs(spark):
    random_numbers = np.random.default_rng(3)
    vectors = random_numbers.normal(size=(400, 16))
    vectors[100:110] = vectors[0]
    rows = [(at, vector.tolist()) for at, vector in enumerate(vectors)]
    odd = [(1000, None), (1050, [0.0] * 16), (1100, [float("nan")] * 16), (1150, [None] * 16), (None, [1.0] * 16), rows[7], (1200, [1.0, 2.0]), (1201, [2.0, 1.0])]
    got = {}
    for row in neighbours.nearest_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(row.query_id, []).append((row.vec_id, row.score))
    assert sorted(got) == [0, 50, 100, 150, 200, 250, 300, 350, 1200]
    assert [vec_id for vec_id, _ in got[0]] == [100, 101, 102, 103, 104] and [vec_id for vec_id, _ in got.pop(1200)] == [1201]
    hits = 0
    for query, found in got.items():
        scores = neighbours.cosines(np.broadcast_to(vectors[query], vectors.shape), vectors)
        scores[query] = -2
        assert all(score == scores[vec_id] for vec_id, score in found)
        hits += len({vec_id for vec_id, _ in found} & set(np.lexsort((np.arange(400), -scores))[:5].tolist()))
    assert hits >= 0.9 * 5 * len(got)
