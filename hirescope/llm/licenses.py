"""Finding the licence of each file of a source tree.

Licence files, the comments that head source files, and single lines that speak of a licence
are compared with the texts and usual notices of known licences, by the cosine of their
TF-IDF vectors. Files without a notice of their own take the licence of the nearest
directory above them that has a licence file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.sources.files import stored

#: Usual notices, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, version 2.0"),
    ("BSD-3-Clause", "Licensed under the 3-clause BSD License"),
    ("BSD-2-Clause", "Licensed under the 2-clause BSD License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Licensed under CC0 1.0"),
]
#: Headings of licence texts, standard file headers, and the texts of short licences.
TEXTS = [
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See
        the License for the specific language governing permissions and limitations under the License.""",
    ),
    (
        "GPL-2.0",
        """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation; either version 2 of the License, or (at your
        option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY
        WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the
        GNU General Public License for more details.""",
    ),
    (
        "GPL-3.0",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY
        WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the
        GNU General Public License for more details.""",
    ),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS
        OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
        AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR
        OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION
        WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE
        SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
        ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.""",
    ),
]
#: The BSD licences share all of their text but one condition.
BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution."""
BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
    promote products derived from this software without specific prior written permission."""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
    WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
    PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
    INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES."""
TEMPLATES = [
    *NOTICES,
    *TEXTS,
    ("BSD-2-Clause", f"{BSD_TERMS} {BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{BSD_TERMS} {BSD_NAMES} {BSD_DISCLAIMER}"),
]
#: Every usual notice has this word, so lines without it can't resemble one closely.
MENTIONS_LICENCE = "(?i)licen[cs]e"
#: Every licence text or header has one of these words.
LEGAL = "(?i)licen[cs]e|permission|redistribut"
LICENCE_FILE = "(?i)^(licen[cs]e|copying)([.-].*)?$"
#: A block comment that a file begins with.
HEADER = r"^\s*(/\*(?s:.*?)\*/|<!--(?s:.*?)-->)"
BLANK_LINE = r"\n[ \t\r]*\n"


def terms(line: Column) -> Column:
    """Lower-case words and version numbers; a hyphen parts them."""
    return F.regexp_extract_all(F.lower(line), F.lit(r"([a-z]+|[0-9]+(?:\.[0-9]+)*)"), 1)


def term_weights(passages: DataFrame, rarity: DataFrame, key: str) -> DataFrame:
    """TF-IDF weights of each passage's terms, scaled to length 1. Columns ``key``, ``term``, ``weight``.

    A term that ``rarity`` lacks can't be shared with a template, but adds to the length.
    """
    counted = passages.select(key, F.explode(terms(F.col("passage"))).alias("term")).groupBy(key, "term").count()
    weighted = counted.join(F.broadcast(rarity), "term", "left").select(
        key, "term", (F.col("count") * F.coalesce("idf", F.lit(1.0))).alias("weight")
    )
    lengths = weighted.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    return weighted.join(lengths, key).select(key, "term", (F.col("weight") / F.col("length")).alias("weight"))


def notice_passages(files: DataFrame) -> DataFrame:
    """What may state a file's licence, from whole texts: ``path``, ``passage`` and its digest ``mark``.

    That is each line that mentions a licence, the comment and the paragraph at the top and,
    of a licence file, the whole text.
    """
    is_licence = F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE)
    lines = F.filter(F.split("text", r"\r\n|\r|\n"), lambda line: line.rlike(MENTIONS_LICENCE))
    opening = F.split(F.ltrim("text", F.lit(" \t\r\n")), BLANK_LINE, 2)[0]
    longer = F.array(F.regexp_extract("text", HEADER, 1), opening, F.when(is_licence, F.col("text")))
    legal = F.filter(longer, lambda passage: passage.rlike(LEGAL))
    passages = files.filter(F.col("text").rlike(LEGAL)).select("path", F.explode(F.concat(lines, legal)).alias("passage"))
    return passages.withColumn("mark", F.md5("passage")).dropDuplicates(["path", "mark"])


def match_templates(passages: DataFrame, min_cosine: float) -> DataFrame:
    """The licence that each distinct passage resembles most: ``mark``, ``licence``, ``cosine``."""
    spark = passages.sparkSession
    templates = spark.range(1).select(
        F.inline(F.array(*[F.struct(F.lit(i).alias("licence"), F.lit(t).alias("passage")) for i, t in TEMPLATES]))
    )
    templates = templates.withColumn("mark", F.md5("passage"))
    passages = passages.select("mark", "passage").dropDuplicates(["mark"])
    # Rarity of the templates' own terms, over all passages and templates: a bounded table.
    own = templates.select(F.explode(F.array_distinct(terms(F.col("passage")))).alias("term"))
    seen = passages.select(F.explode(F.array_distinct(terms(F.col("passage")))).alias("term"))
    total = passages.select("mark").union(templates.select("mark")).agg(F.count(F.lit(1))).scalar()
    rarity = stored(
        seen.join(F.broadcast(own.distinct()), "term", "left_semi")
        .union(own)
        .groupBy("term")
        .count()
        .select("term", (F.log((total + 1) / (F.col("count") + 1)) + 1).alias("idf")),
        "term-rarity",
    )
    weights = term_weights(templates, rarity, "mark").toDF("template", "term", "template_weight")
    cosines = (
        term_weights(passages, rarity, "mark")
        .join(F.broadcast(weights), "term")
        .groupBy("mark", "template")
        .agg(F.sum(F.col("weight") * F.col("template_weight")).alias("cosine"))
        .filter(F.col("cosine") >= min_cosine)
        .join(F.broadcast(templates.select(F.col("mark").alias("template"), "licence")), "template")
    )
    best = F.max(F.struct("cosine", "licence")).alias("best")
    return cosines.groupBy("mark").agg(best).select("mark", "best.licence", "best.cosine")


def file_licences(files: DataFrame, min_cosine: float = 0.6) -> DataFrame:
    """The licence of each file, from columns ``path`` (with ``/``) and ``text``.

    Columns of ``files`` other than ``text``, with ``licence`` (null if there is none),
    ``cosine`` to its text or notice and ``found_in``: the file itself, or the directory
    whose licence file covers it. Of several notices the closest counts, then the
    last by name. A null path or text has no notice; a null path inherits none.
    """
    passages = stored(notice_passages(files), "notice-passages")
    best = F.max(F.struct("cosine", "licence")).alias("best")
    matched = match_templates(passages, min_cosine)
    own = stored(passages.select("path", "mark").join(matched, "mark").groupBy("path").agg(best), "own-licences")
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    covering = stored(
        own.filter(F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE))
        .groupBy(folder.alias("folder"))
        .agg(F.max("best").alias("best")),
        "covering-licences",
    )
    # Licences are looked up once per directory: all those above it, nearest first.
    folders = files.filter("path IS NOT NULL").select(folder.alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/")
    )
    inherited = (
        folders.select("folder", F.explode(F.array_distinct(above)).alias("above"))
        .join(covering.toDF("above", "best"), "above")
        .groupBy("folder")
        .agg(F.max(F.struct(F.length("above").alias("depth"), "above", "best")).alias("nearest"))
    )
    inherited = stored(inherited, "inherited-licences")
    kept = [c for c in files.columns if c not in ("text", "licence", "cosine", "found_in")]
    return (
        files.select(*kept, folder.alias("_folder"))
        .join(own.select("path", F.col("best").alias("_own")), "path", "left")
        .join(inherited.toDF("_folder", "_nearest"), "_folder", "left")
        .select(
            *kept,
            F.coalesce("_own.licence", "_nearest.best.licence").alias("licence"),
            F.coalesce("_own.cosine", "_nearest.best.cosine").alias("cosine"),
            F.when(F.col("_own").isNotNull(), F.col("path")).otherwise(F.col("_nearest.above")).alias("found_in"),
        )
    )
