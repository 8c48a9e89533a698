from __future__ import annotations

from hirescope.llm import licenses
from hirescope.llm.licenses import file_licences


def test_files_have_their_own_licence_or_that_of_the_nearest_directory(spark):
    files = [
        ("a/LICENSE", "MIT License\n\nReleased under the MIT License."),
        ("a/src/main.c", "int main;"),
        ("a/src/lib/LICENSE.txt", "licensed under the Apache License, version 2.0"),
        ("a/src/lib/deep/er/x.c", ""),
        ("a/src/lib/y.c", "/* This work is licensed under the GNU General Public License, version 2. */\r\ncode"),
        ("ab/z.c", "No notice. We license nothing here and say so in very many other words."),
        ("top.c", None),
        (None, "Licensed under CC BY-NC 4.0."),
    ]
    rows = file_licences(spark.createDataFrame([(*f, 1) for f in files], "path string, text string, cosine int"))
    assert {r["path"]: (r["licence"], r["found_in"]) for r in rows.collect()} == {
        "a/LICENSE": ("MIT", "a/LICENSE"),
        "a/src/main.c": ("MIT", "a"),
        "a/src/lib/LICENSE.txt": ("Apache-2.0", "a/src/lib/LICENSE.txt"),
        "a/src/lib/deep/er/x.c": ("Apache-2.0", "a/src/lib"),
        "a/src/lib/y.c": ("GPL-2.0", "a/src/lib/y.c"),
        "ab/z.c": (None, None),
        "top.c": (None, None),
        None: (None, None),
    }
    assert file_licences(spark.createDataFrame([], "path string, text string")).count() == 0


MIT = """Copyright (c) 2020 Somebody

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
GPL = """/* tool.c
 *
 * This program is free software; you can redistribute it and/or modify it
 * under the terms of the GNU General Public License as published by the Free
 * Software Foundation; either version {} of the License, or (at your option)
 * any later version.
 */
int main;
"""


def test_whole_texts_and_wrapped_headers_are_recognised(spark):
    bsd = f"Copyright 2021, Somebody\n\n{licenses.BSD_TERMS}\n\n{licenses.BSD_DISCLAIMER}"
    files = {
        "mit/LICENSE": (MIT, "MIT"),
        "bsd2/COPYING": (bsd, "BSD-2-Clause"),
        "bsd3/COPYING": (bsd.replace("\n\nTHIS", f"\n\n{licenses.BSD_NAMES}\n\nTHIS"), "BSD-3-Clause"),
        "old.c": (GPL.format(2), "GPL-2.0"),
        "new.c": (GPL.format(3), "GPL-3.0"),
        "apache/LICENSE": (
            "\n   Apache License\n   Version 2.0, January 2004\n   http://www.apache.org/licenses/\n\n   TERMS AND CONDITIONS",
            "Apache-2.0",
        ),
        "essay.txt": ("We asked for permission to sing, and nobody gave it.", None),
    }
    found = file_licences(spark.createDataFrame([(path, text) for path, (text, _) in files.items()], "path string, text string"))
    assert {r.path: r.licence for r in found.collect()} == {path: licence for path, (_, licence) in files.items()}
