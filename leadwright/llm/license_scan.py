"""Find licence notices in texts with MinHash bands over text windows, then exact containment.

Every notice is a set of five-word shingles. Texts and notices are cut into overlapping windows of
``WINDOW`` shingles, and a text window that shares a MinHash value with a notice's window retrieves
the notice. A text holding 80 % of a notice has a window that resembles one of the notice's by half
or more, and with one value to a band and ``BANDS`` bands such a pair is missed less than once in a
million times. Notices shorter than a window are looked up by windows of one shingle, whose MinHash
is the shingle's own hash. Each notice retrieved is then checked exactly: it is reported if the
words around the window contain at least 80 % of its shingles. All steps are Spark expressions.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
WINDOW = 8
STRIDE = 2
BANDS = 20

# Conditions that both usual BSD licences begin with. Numbers of list items are left out here and
# below, as texts may have bullets instead.
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met: Redistributions of source code must retain the above copyright notice, this list of"
    " conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,"
    " this list of conditions and the following disclaimer in the documentation and/or other materials provided with the"
    " distribution."
)
# Notices as projects print them, by SPDX identifier; short licences in full.
NOTICES: list[tuple[str, str]] = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
     " associated documentation files, to deal in the Software without restriction"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
     " associated documentation files (the \"Software\"), to deal in the Software without restriction, including"
     " without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies"
     " of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
     " conditions: The above copyright notice and this permission notice shall be included in all copies or"
     " substantial portions of the Software."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License"
     " is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-or-later", "it under the terms of the GNU General Public License as published by the Free Software"
     " Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0-or-later", "it under the terms of the GNU General Public License as published by the Free Software"
     " Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-2.1-or-later", "modify it under the terms of the GNU Lesser General Public License as published by the Free"
     " Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0-or-later", "modify it under the terms of the GNU Lesser General Public License as published by the Free"
     " Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0-or-later", "it under the terms of the GNU Affero General Public License as published by the Free"
     " Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"
     " provided that the following conditions are met"),
    ("BSD-2-Clause", BSD_CONDITIONS),
    ("BSD-3-Clause", BSD_CONDITIONS + " Neither the name of the copyright holder nor the names of its contributors may be"
     " used to endorse or promote products derived from this software without specific prior written permission."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL-1.0", "are made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "are made available under the terms of the Eclipse Public License 2.0"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
     " hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be"
     " held liable for any damages arising from the use of this software. Permission is granted to anyone to use this"
     " software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject"
     " to the following restrictions: The origin of this software must not be misrepresented; you must not claim that"
     " you wrote the original software. If you use this software in a product, an acknowledgment in the product"
     " documentation would be appreciated but is not required. Altered source versions must be plainly marked as such,"
     " and must not be misrepresented as being the original software. This notice may not be removed or altered from"
     " any source distribution."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the"
     " software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display,"
     " distribute, execute, and transmit the Software, and to prepare derivative works of the Software"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
]
# Words that tell one licence of a family from another, besides numbers.
FAMILY_WORDS = ("affero", "lesser", "sharealike", "sa", "nc", "nd")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once although ``use`` needs it for every element."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: Column) -> Column:
    """Each run of five words, or all words of a shorter text."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1)))
    return F.transform(starts, lambda start: F.concat_ws(" ", F.slice(words, start, SHINGLE_WORDS)))


def _keys(shingles: Column, stride: int, keep: Callable[[Column], Column]) -> Column:
    """``at``, ``band`` and ``value`` of all windows that ``keep`` accepts; band -1 has single shingles."""

    def key(at: Column, band: Column, value: Column) -> Column:
        return F.struct(at.cast("int").alias("at"), band.cast("int").alias("band"), value.alias("value"))

    def of_band(hashes: Column, band: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(hashes) - WINDOW + stride, F.lit(1)), F.lit(stride))
        return _with(
            F.transform(hashes, lambda value: F.xxhash64(value, band)),
            lambda ranks: F.filter(
                F.transform(starts, lambda at: key(at, band, F.array_min(F.slice(ranks, at, WINDOW)))), keep
            ),
        )

    def of_text(hashes: Column) -> Column:
        single = F.filter(F.transform(hashes, lambda value, at: key(at + 1, F.lit(-1), value)), keep)
        bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda band: of_band(hashes, band))
        return F.concat(single, F.flatten(bands))

    return _with(F.transform(shingles, lambda shingle: F.xxhash64(shingle)), of_text)


def telling_words(notices: list[tuple[str, str]]) -> list[str]:
    """Words of which every text that contains 80 % of some notice has at least one.

    For each notice, its longest words are taken until the shingles without any of them are fewer
    than that share.
    """
    chosen: set[str] = set()
    for _, text in notices:
        words = re.findall(r"[^\W_]+", text.lower())
        shingles = [set(words[at : at + SHINGLE_WORDS]) for at in range(max(1, len(words) - SHINGLE_WORDS + 1))]
        for word in sorted(set(words), key=lambda word: (word not in chosen, -len(word), word)):
            if sum(not shingle & chosen for shingle in shingles) < MIN_CONTAINMENT * len(shingles):
                break
            chosen.add(word)
    return sorted(chosen)


def license_notices(
    docs: DataFrame,
    notices: list[tuple[str, str]] = NOTICES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id``, ``license_id``, ``containment`` and ``first_word`` of all licences found.

    One row per document and licence: the largest share of a notice's shingles found together, and
    where the shared words begin, counted from 1. The notice's numbers and the words that name a
    member of a licence family must be among the shared words, so GPL 2 is never taken for GPL 3,
    and of notices that begin at the same place only the one with most shared words counts. Letter
    case and punctuation make no difference. Null and empty texts have no notices, rows repeating an id are
    one document, and an empty table gives no rows. ``notices`` should be a short list; it is sent
    to every task.
    """
    spark = docs.sparkSession
    listed = F.array(
        *[F.struct(F.lit(i).alias("notice"), F.lit(name).alias("license_id"), F.lit(text).alias("notice_text"))
          for i, (name, text) in enumerate(notices)]
    )
    shingles = _shingles(_words(F.col("notice_text")))
    known = spark.range(1).select(F.inline(listed)).withColumn("shingles", F.array_distinct(shingles))
    long = F.size("shingles") >= WINDOW
    wanted = known.select("notice", long.alias("long"), F.inline(_keys(F.col("shingles"), 1, lambda key: F.lit(True))))
    wanted = wanted.filter(F.when(F.col("long"), F.col("band") >= 0).otherwise(F.col("band") < 0))
    keys = wanted.select("band", "value", "notice").distinct()
    values = sorted({row.value for row in keys.collect()})  # as many as the notices have windows and bands

    reach = max(len(text.split()) for _, text in notices) + WINDOW

    def found(words: Column) -> Column:
        hits = _keys(_shingles(words), STRIDE, lambda key: key["value"].isin(values))
        return F.transform(
            hits,
            lambda hit: F.struct(
                hit["at"].alias("at"), hit["band"].alias("band"), hit["value"].alias("value"),
                F.slice(words, F.greatest(hit["at"] - reach, F.lit(1)), 2 * reach + WINDOW).alias("around"),
            ),
        )

    text = F.col(text_col).cast("string")
    lower = F.lower(text)
    may_match = F.lit(False)
    for word in telling_words(notices):
        may_match = may_match | lower.contains(word)
    windows = docs.filter(may_match).select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.inline(_with(_words(text), found))
    )
    retrieved = windows.join(F.broadcast(keys), ["band", "value"]).join(
        F.broadcast(known.select("notice", "license_id", "shingles")), "notice"
    )
    # Where in the text the words around a window begin, and which of their shingles are shared.
    start = F.greatest(F.col("at") - reach, F.lit(1))
    compared = retrieved.withColumn("nearby", _shingles(F.col("around"))).withColumn(
        "common", F.array_intersect("nearby", "shingles")
    )
    telling = rf"\b([0-9]+|v[0-9]+|{'|'.join(FAMILY_WORDS)})\b"
    shared_words = F.array_join("common", " ")
    needed = F.regexp_extract_all(F.array_join("shingles", " "), F.lit(telling), F.lit(1))
    complete = F.size(F.array_except(needed, F.split(shared_words, " "))) == 0
    matches = (
        compared.filter((F.size("common") >= MIN_CONTAINMENT * F.size("shingles")) & complete)
        .select(
            "doc_id",
            "license_id",
            (F.size("common") / F.size("shingles")).alias("containment"),
            F.size("common").alias("shared"),
            (start + F.array_position("nearby", F.col("common")[0]) - 1).cast("int").alias("first_word"),
        )
        .distinct()
    )
    beside = Window.partitionBy("doc_id").orderBy("first_word").rangeBetween(-SHINGLE_WORDS, SHINGLE_WORDS)
    return (
        matches.withColumn("most", F.max("shared").over(beside))
        .filter("shared = most")
        .groupBy("doc_id", "license_id")
        .agg(F.max("containment").alias("containment"), F.min("first_word").alias("first_word"))
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_notices(spark.read.parquet(f"{tables_dir}/documents.parquet"))
