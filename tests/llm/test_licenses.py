import math
import re

import pytest

from ledgerlake.llm import licenses

# Made-up files: notices in texts and folders, and licence files above them.
FILES = [
    ("a/LICENSE", "Released under the MIT License."), ("a/x.py", "print(1)"), ("a/b/y.py", None), ("a/b/c/LICENSE.txt", "Licensed under the Apache License, Version 2.0."),
    ("a/b/c/d/z.py", ""), ("a/b/c/own.py", "Some words here.\nThis work is licensed under the GNU General Public License, version 3."),
    ("free.py", "He has a poetic licence to say so, and many more words."), (None, "text"), ("a/x.py", "print(1)"),
]


def test_own_and_inherited_licences(spark):
    files = spark.createDataFrame(FILES, "path string, text string")
    got = {r["path"]: (r["licence"], r["licence_from"]) for r in licenses.file_licences(files).collect()}
    assert got == {
        "a/LICENSE": ("MIT", None), "a/x.py": ("MIT", "a"), "a/b/y.py": ("MIT", "a"), "a/b/c/LICENSE.txt": ("Apache-2.0", None),
        "a/b/c/d/z.py": ("Apache-2.0", "a/b/c"), "a/b/c/own.py": ("GPL", None), "free.py": (None, None), None: (None, None),
    }
    assert licenses.file_licences(files.where("false")).count() == 0


MIT_TEXT = """Copyright (c) 2020 Some Name

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction."""
BSD_TEXT = """Copyright (c) 2020, Some Name. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""
THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""


def licences(spark, files):
    # A few made-up stories make the common words common.
    stories = [(f"story/{i}.txt", f"The end of all things is to come to any person under the sun, and with or without a name {i}.") for i in range(30)]
    found = licenses.file_licences(spark.createDataFrame(files + stories, "path string, text string")).where("path not like 'story/%'")
    return sorted((r["path"], r["licence"], r["licence_from"]) for r in found.collect())


def test_reserved_rights_and_licence_texts(spark):
    files = [
        ("a/LICENSE", MIT_TEXT), ("a/closed.txt", "A story.\nAll rights reserved."), ("a/firm.txt", "(c) 2020 The Example Firm, all rights reserved"),
        ("b/COPYING", BSD_TEXT), ("b/x.py", "print(1)"), ("c/LICENSE", BSD_TEXT + THIRD_CLAUSE),
    ]
    assert licences(spark, files) == [
        ("a/LICENSE", "MIT", None), ("a/closed.txt", licenses.RESERVED, None), ("a/firm.txt", licenses.RESERVED, None),
        ("b/COPYING", "BSD-2-Clause", None), ("b/x.py", "BSD-2-Clause", "b"), ("c/LICENSE", "BSD-3-Clause", None),
    ]


def test_all_licences_of_a_file_and_of_a_folder_are_kept(spark):
    files = [
        ("a/LICENSE-MIT", MIT_TEXT), ("a/LICENSE-APACHE", "Apache License\nVersion 2.0\nLicensed under the Apache License, Version 2.0"), ("a/src/x.rs", "fn main() {}"),
        ("b/two.py", "Licensed under CC BY 4.0.\nReleased under the MIT License."), ("b/either.rs", "Licensed under either of Apache License, Version 2.0 or MIT license at your option."),
    ]
    assert licences(spark, files) == [
        ("a/LICENSE-APACHE", "Apache-2.0", None), ("a/LICENSE-MIT", "MIT", None), ("a/src/x.rs", "Apache-2.0", "a"), ("a/src/x.rs", "MIT", "a"),
        ("b/either.rs", "Apache-2.0", None), ("b/either.rs", "MIT", None), ("b/two.py", "CC-BY", None), ("b/two.py", "MIT", None),
    ]


HEADERS = {
    "GPL": [
        "This program is free software: you can redistribute it and/or modify\n it under the terms of the GNU General Public License as published by\n the Free Software Foundation, either version 3 of the License, or\n (at your option) any later version.",
        "This program is free software; you can redistribute it and/or\nmodify it under the terms of the GNU General Public License\nas published by the Free Software Foundation; either version 2\nof the License, or (at your option) any later version.",
        "# SPDX-License-Identifier: GPL-3.0-only",
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\nLicense as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version.",
        "// SPDX-License-Identifier: LGPL-2.1-or-later",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/."],
    "MIT": ["/* SPDX-License-Identifier: MIT */"],
    "CC-BY-SA": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "BSD-3-Clause": ["SPDX-License-Identifier: BSD-3-Clause"],
    "Apache-2.0": ['Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.'],
}


def test_usual_headers(spark):
    files = [(f"{licence}/{i}.c", f"{text}\n\nint x;") for licence, texts in HEADERS.items() for i, text in enumerate(texts)]
    assert licences(spark, files) == sorted((path, path.split("/")[0], None) for path, _ in files)


def test_similarity_is_the_cosine_of_weighted_counts(spark):
    texts = ["Released under the terms of the MIT License", "the MIT License", "of the terms of it all", "under the licence of a Mozilla", None]
    files = [(f"{i}.txt", t) for i, t in enumerate(texts)]
    split = [re.findall(r"[a-z]+|[0-9]+(?:[.][0-9]+)*", (t or "").lower()) for t in texts]
    known = {w for _, notice in licenses.NOTICES for w in re.findall(r"[a-z]+|[0-9]+(?:[.][0-9]+)*", notice.lower())}
    rarity = lambda w: math.log(6 / ((sum(w in s for s in split) if w in known else 0) + 1)) + 1

    def cosine(first, second):
        a, b = ({w: s.count(w) * rarity(w) for w in s} for s in (first, second))
        return sum(a[w] * b.get(w, 0) for w in a) / math.sqrt(sum(x * x for x in a.values()) * sum(x * x for x in b.values()))

    best = {i: max(cosine(s, re.findall(r"[a-z]+|[0-9]+(?:[.][0-9]+)*", notice.lower())) for _, notice in licenses.NOTICES) for i, s in enumerate(split) if s}
    got = {r["path"]: r["similarity"] for r in licenses.own_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == pytest.approx({f"{i}.txt": s for i, s in best.items() if s >= licenses.SIMILARITY}, abs=1e-8) and "0.txt" in got


def test_long_sentences_that_only_touch_on_licences_are_not_compared(spark):
    # Made-up sentences; the rarities are those of words that few files have.
    rarity = {w: 3.0 for w in "licensed under the mit license released".split()}
    long = "licensed under the " + " ".join(f"word{chr(97 + i)}" for i in range(20))
    texts = ["licensed under the mit license", "released under the mit license today", long, "license " * 30 + "x", "nothing"]
    df = spark.createDataFrame([(i, t.split()) for i, t in enumerate(texts)], "i int, words array<string>")
    assert [r[0] for r in df.where(licenses._can_match(df.words, rarity, 4.0)).select("i").orderBy("i").collect()] == [0, 1, 3]
