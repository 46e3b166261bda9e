"""Licences of files, from their notices and from the licence files above them.

Every sentence or line is compared with notices and licence texts that are known, by the cosine of
their word counts weighted by rarity among all files.  One that many files share is compared once.
Each gives the licence of the closest
notice, or several if they are equally close, and a file has all the licences that its sentences
give.  A file without any takes all those of the nearest folder above it that holds licence files.
All of it is DataFrame operations.

Reserved rights count only in a file that grants no licence, and the two BSD clauses only without
the third.  Null and empty texts have no notice, and a null path has no folder.  Rows that share a
path count as one file.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.staging import stage

RESERVED = "All rights reserved"
_EITHER = "Licensed under either of Apache License, Version 2.0 or MIT license at your option"
#: Licence and wording of its usual notices, and of the lines or sentences by which its text is known.
NOTICES = (
    (RESERVED, "All rights reserved"),
    ("Apache-2.0", _EITHER),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "contributors may be used to endorse or promote products derived from"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License"),
    ("CC-BY", "Licensed under CC BY 4.0"),
    ("CC-BY", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-SA", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("GPL", "GNU General Public License"),
    ("GPL", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL", "redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("GPL", "it under the terms of the GNU General Public License as published by"),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL", "GNU Lesser General Public License"),
    ("LGPL", "modify it under the terms of the GNU Lesser General Public"),
    ("LGPL", "it under the terms of the GNU Lesser General Public License as published by"),
    ("LGPL", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL", "This library is licensed under the GNU Lesser General Public License"),
    ("MIT", _EITHER),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("BSD-2-Clause", "SPDX-License-Identifier: BSD-2-Clause"),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("CC-BY", "SPDX-License-Identifier: CC-BY-4.0"),
    ("CC-BY-NC", "SPDX-License-Identifier: CC-BY-NC-4.0"),
    ("CC-BY-SA", "SPDX-License-Identifier: CC-BY-SA-4.0"),
    ("GPL", "SPDX-License-Identifier: GPL-2.0-only"),
    ("GPL", "SPDX-License-Identifier: GPL-2.0-or-later"),
    ("GPL", "SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL", "SPDX-License-Identifier: GPL-3.0-or-later"),
    ("LGPL", "SPDX-License-Identifier: LGPL-2.1-only"),
    ("LGPL", "SPDX-License-Identifier: LGPL-2.1-or-later"),
    ("LGPL", "SPDX-License-Identifier: LGPL-3.0-only"),
    ("LGPL", "SPDX-License-Identifier: LGPL-3.0-or-later"),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("MPL-2.0", "SPDX-License-Identifier: MPL-2.0"),
)
#: Ends of lines and sentences (not the colon of a licence tag), and both ends of reserved rights, which often follow a name.
_BREAK = r"\n|(?<=[.;:!?])(?<!Identifier:) +(?=\p{Lu})|(?i)\b(?=all rights reserved\b)|(?<=\ball rights reserved)\b"
_LICENCE_FILE = "(?i)^(licen[sc]e|copying)([.-].*)?$"
SIMILARITY = 0.7


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit("([a-z]+|[0-9]+(?:[.][0-9]+)*)"), 1)


def _weighted(texts: DataFrame, key: list[str], rarity: DataFrame, rarest: float) -> DataFrame:
    """``word`` and its ``weight`` for every row of ``words``, each row's weights having length 1."""
    counts = texts.select(*key, F.explode("words").alias("word")).groupBy(*key, "word").count()
    weights = counts.join(F.broadcast(rarity), "word", "left").withColumn("weight", F.col("count") * F.coalesce("rarity", F.lit(rarest)))
    length = weights.groupBy(*key).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    return weights.join(length, key).select(*key, "word", (F.col("weight") / F.col("length")).alias("weight"))


def _telling(asked: DataFrame) -> list[str]:
    """The rarest words of every notice, so many that no text without any of them is similar enough."""
    rest, telling = {}, set()
    for notice, word, weight in sorted(asked.select("notice", "word", "wanted").collect(), key=lambda r: (-r[2], r[1])):
        if rest.setdefault(notice, 1.0) >= SIMILARITY**2 - 1e-9:
            telling.add(word)
        rest[notice] -= weight**2
    return sorted(telling)


def _can_match(words: Column, rarity: dict[str, float], rarest: float) -> Column:
    """Whether words that notices use make up enough of a sentence for any notice to be similar enough.

    A word of no notice counts at least once, with the weight of the rarest."""
    known = F.array(*map(F.lit, sorted(rarity)))
    weight = F.create_map(*(F.lit(x) for item in sorted(rarity.items()) for x in item))
    met = F.filter(words, lambda w: w.isin(*rarity))
    squares = F.transform(F.array_distinct(met), lambda w: (F.size(F.filter(met, lambda x: x == w)) * weight[w]) ** 2)
    shared = F.aggregate(squares, F.lit(0.0), lambda total, square: total + square)
    return shared >= (SIMILARITY**2 - 1e-6) * (shared + F.size(F.array_except(words, known)) * rarest**2)


def own_licences(files: DataFrame) -> DataFrame:
    """``path``, ``licence`` and ``similarity`` of every licence that a file in (path, text) names.

    Rarity is counted over all files, for the words of the notices; that list is fixed, so it can be
    broadcast.  Any other word counts as one that no other file has."""
    spark = files.sparkSession
    notices = spark.createDataFrame([(i, *n) for i, n in enumerate(NOTICES)], "notice int, licence string, text string").withColumn("words", _words(F.col("text")))
    known = sorted({w for (words,) in notices.select("words").collect() for w in words})
    met = F.array_intersect(_words(F.col("text")), F.array(*map(F.lit, known)))
    total = files.count()
    rarity = files.select(F.explode(met).alias("word")).groupBy("word").count().select("word", (F.log((total + 1) / (F.col("count") + 1)) + 1).alias("rarity"))
    rarest = float(spark.range(1).select(F.log(F.lit(total + 1.0)) + 1).first()[0])
    rarities = {w: rarest for w in known} | dict(map(tuple, rarity.collect()))
    rarity = spark.createDataFrame(list(rarities.items()), "word string, rarity double")
    asked = _weighted(notices, ["notice", "licence"], rarity, rarest).withColumnRenamed("weight", "wanted")

    sentences = (
        files.select("path", F.explode(F.split("text", _BREAK)).alias("text")).select("path", _words(F.col("text")).alias("words"))
        .where(F.arrays_overlap("words", F.array(*map(F.lit, _telling(asked)))))
    )
    said = stage(sentences.select("path", F.array_join("words", " ").alias("sentence")).distinct(), "notices")
    different = said.select("sentence").distinct().withColumn("words", F.split("sentence", " ")).where(_can_match(F.col("words"), rarities, rarest))
    matches = (
        _weighted(different, ["sentence"], rarity, rarest).join(F.broadcast(asked), "word")
        .groupBy("sentence", "notice", "licence").agg(F.round(F.sum(F.col("weight") * F.col("wanted")), 9).alias("similarity"))
    )
    close = matches.where(F.col("similarity") >= SIMILARITY).groupBy("sentence").agg(F.max("similarity").alias("top"), F.collect_set(F.struct("licence", "similarity")).alias("all"))
    meant = close.select("sentence", F.filter("all", lambda x: x["similarity"] == F.col("top")).alias("all"))
    named = said.join(meant, "sentence").select("path", F.inline("all")).groupBy("path", "licence").agg(F.max("similarity").alias("similarity"))
    together = named.groupBy("path").agg(F.collect_list(F.struct("licence", "similarity")).alias("all"))
    third = F.exists("all", lambda x: x["licence"] == "BSD-3-Clause")
    covered = lambda x: (x["licence"] == RESERVED) & (F.size("all") > 1) | (x["licence"] == "BSD-2-Clause") & third
    return together.select("path", F.inline(F.filter("all", lambda x: ~covered(x))))


def file_licences(files: DataFrame) -> DataFrame:
    """``path``, ``licence``, ``similarity`` and ``licence_from`` (the folder whose licence files
    apply; null for a notice of its own) of every file in (path, text), one row for each licence."""
    own = own_licences(files)
    folder, name = F.regexp_replace("path", "/?[^/]*$", ""), F.substring_index("path", "/", -1)
    folders = (
        own.where(name.rlike(_LICENCE_FILE)).groupBy(folder.alias("folder"), "licence").agg(F.max("similarity").alias("similarity"))
        .groupBy("folder").agg(F.collect_list(F.struct("licence", "similarity")).alias("all"))
    )
    steps = F.split(folder, "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    paths = files.select("path").distinct()
    inherited = (
        paths.where("path is not null").join(own, "path", "left_anti").select("path", F.explode(F.array_distinct(above)).alias("folder"))
        .join(folders, "folder").groupBy("path").agg(F.max(F.struct(F.length("folder"), "folder", "all")).alias("near"))
        .select("path", F.inline("near.all"), F.col("near.folder").alias("licence_from"))
    )
    found = reduce(DataFrame.unionByName, [own.withColumn("licence_from", F.lit(None).cast("string")), inherited])
    return paths.join(found, "path", "left").select("path", "licence", "similarity", "licence_from")
