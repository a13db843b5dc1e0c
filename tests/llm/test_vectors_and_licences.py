"""Vector links against brute force, and licence rules on made-up files."""

import numpy as np
import pytest

from farebox.llm import licences, vectors


@pytest.mark.parametrize("tile, leaf", [(1_500, 40), (25, 40), (25, 5_000)])
def test_vector_groups(spark, monkeypatch, tile, leaf):
    monkeypatch.setattr(vectors, "TILE_ROWS", tile)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 24))
    rows = [(int(i), int(i % 3), [float(x) for x in v]) for i, v in enumerate(base)]
    for i in range(60, 400):
        _, label, near = rows[rng.integers(0, 30) if i % 2 else 0]
        noise = rng.normal(size=24) * 0.13 * np.linalg.norm(near) / 5 * rng.random()
        rows.append((i, label, [float(x) for x in np.array(near) * rng.random() * 3 + noise] if i % 5 else near))
    rows += [(900, 1, None), (901, None, rows[1][2]), (902, 1, [0.0] * 24), (903, 1, [float("nan")] * 24), (904, 1, [None] * 24), (905, 1, [1.0, 2.0]), (906, 1, []), (907, 1, [float("inf")] * 24)]
    frame = spark.createDataFrame([(*r, "x", 3) for r in rows], "vec_id long, label int, embedding array<double>, leaf string, copies int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_vectors(frame, leaf_rows=leaf).collect()}

    fine = {i: (label, np.array(v) / np.linalg.norm(v)) for i, label, v in rows[:400]} | {905: (1, None)}
    links = {i: {j for j in fine if j != i and 905 not in (i, j) and fine[i][0] == fine[j][0] and fine[i][1] @ fine[j][1] >= 0.98} for i in fine}
    group = {r[0]: r[0] for r in rows}
    for _ in range(20):
        for i in fine:
            group[i] = min([group[i], *(group[j] for j in links[i])])
    assert sum(map(len, links.values())) > 2000
    assert got == {i: (len(links.get(i, ())), group[i], group[i] == i) for i in group}


def test_empty_vectors(spark):
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, label int, embedding array<float>")).count() == 0


# The file texts below are made up for the test.
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
NAMES = "3. Neither the name of Example Corp nor the names of its contributors may be used to endorse or promote products\nderived from this software without specific prior written permission. "


def test_licences(spark):
    texts = {
        1: "Some text.\nReleased under the MIT License.\nMore text",
        2: "Title\n\n" + BSD,
        3: BSD + NAMES,
        4: "Licensed under CC BY-NC 4.0. And so on. Licensed under the Apache License,\nVersion 2.0.",
        5: None,
        6: "",
        7: "He licensed under the table. The MIT licence is short.",
        8: "this work is licensed under the GNU General Public License, version 3.\n" * 3,
        9: "x" * 200_000 + "\nSPDX-License-Identifier: MIT",
    }
    docs = spark.createDataFrame([(k, t, "en") for k, t in texts.items()], "doc_id long, text string, licences string")
    got = {r.doc_id: r.licences for r in licences.scan_licences(docs).collect()}
    assert got == {1: ["MIT"], 2: ["BSD-2-Clause"], 3: ["BSD-3-Clause"], 4: ["CC-BY-NC-4.0", "Apache-2.0"], 5: [], 6: [], 7: [], 8: ["GPL-3.0"], 9: ["MIT"]}


GPL = """This {0} is free software; you can redistribute it and/or modify
it under the terms of the GNU {1}General Public License as published by
the Free Software Foundation; either version {2} of the License, or
(at your option) any later version."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""


def commented(text, mark=" *"):
    return "\n".join(f"{mark} {line}".rstrip() for line in text.split("\n"))


SPELT_OUT = {
    "the GNU General Public License version 2 or any later version": "GPL-2.0-or-later",
    "the GNU General Public License version 3 or any later version": "GPL-3.0-or-later",
    "the GNU Lesser General Public License version 2.1 or any later version": "LGPL-2.1-or-later",
    "the GNU Lesser General Public License version 3 or any later version": "LGPL-3.0-or-later",
    "the GNU Affero General Public License version 3 or any later version": "AGPL-3.0-or-later",
    "the Apache License version 2.0": "Apache-2.0",
    "the MIT License": "MIT",
    "the BSD 3-Clause License": "BSD-3-Clause",
    "the BSD 2-Clause License": "BSD-2-Clause",
    "the ISC License": "ISC",
    "the Mozilla Public License 2.0": "MPL-2.0",
    "Creative Commons Attribution 4.0": "CC-BY-4.0",
    "Creative Commons Attribution-ShareAlike 4.0": "CC-BY-SA-4.0",
}


@pytest.mark.parametrize(
    "text, want",
    [
        ("This software is released under the MIT License.", ["MIT"]),
        ("Our tool is licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["Apache-2.0", "MIT"]),
        (GPL.format("program", "", 2), ["GPL-2.0-or-later"]),
        (GPL.format("program", "", 3), ["GPL-3.0-or-later"]),
        (GPL.format("library", "Lesser ", "2.1"), ["LGPL-2.1-or-later"]),
        (GPL.format("program", "Affero ", 3), ["AGPL-3.0-or-later"]),
        ("/*\n" + commented(GPL.format("program", "", 2)) + "\n */\nint x;", ["GPL-2.0-or-later"]),
        ("/*\n" + commented(MIT) + "\n */\nint x;", ["MIT"]),
        (commented(MIT, "#"), ["MIT"]),
        ("/*\n" + commented(BSD + NAMES) + "\n */", ["BSD-3-Clause"]),
        ("ISC License\n\nCopyright Example", ["ISC"]),
        ("The data are available under CC0 1.0.", ["CC0-1.0"]),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
        ("// SPDX-License-Identifier: LGPL-2.1-or-later", ["LGPL-2.1-or-later"]),
        ("It is not licensed under the MIT License.", []),
        ("Licensed under terms unlike the MIT License.", []),
        ("Published under MIT Press, 2020.", []),
        ("The gas is released under zero pressure.", []),
        ("Released under MIT.", ["MIT"]),
        ("Parts are licensed under " + ", ".join(SPELT_OUT) + ".", [*SPELT_OUT.values()]),
    ],
)
def test_licence_wordings(text, want):
    assert licences.SentenceRules().match(text)[0] == want
