"""Licences of a small made-up file tree, found by hand."""

import pytest

from pitwall.llm.license_scan import file_notices, licensed_files

PROSE = "some words of a text that states nothing\nand another line of it\n"


def test_notices_and_inheritance(spark):
    files = [
        ("a/LICENSE", PROSE + "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "MIT", None),
        ("a/x.c", PROSE, "MIT", "a"),
        ("a/b/c/x.c", PROSE, "MIT", "a"),
        ("a/b/c/own.c", PROSE * 50 + "// LICENSED under the Apache License; version 2.0", "Apache-2.0", None),
        ("a/d/COPYING.txt", "All rights reserved.", "LicenseRef-all-rights-reserved", None),
        ("a/d/License.md", "Released under the MIT License.", "MIT", None),
        ("a/d/e/y.c", None, "LicenseRef-all-rights-reserved AND MIT", "a/d"),
        ("ab/x.c", PROSE, None, None),
        ("ab/NOTICE", PROSE, None, None),
        ("top.c", "", None, None),
        (None, PROSE, None, None),
        ("twice/x.c", PROSE, None, None), ("twice/x.c", PROSE, None, None),
    ]
    rows = licensed_files(spark.createDataFrame([(p, t, i) for i, (p, t, _, _) in enumerate(files)], "path string, text string, row int")).collect()
    assert sorted((r.row, r.path, r.license, r.inherited_from) for r in rows) == [(i, p, l, d) for i, (p, _, l, d) in enumerate(files)]


def test_root_licence_and_empty_table(spark):
    files = spark.createDataFrame([("LICENSE", "Licensed under CC BY-NC 4.0."), ("x", "a"), ("d/e/x", "a")], "path string, text string")
    assert {(r.path, r.license, r.inherited_from) for r in licensed_files(files).collect()} == {
        ("LICENSE", "CC-BY-NC-4.0", None), ("x", "CC-BY-NC-4.0", ""), ("d/e/x", "CC-BY-NC-4.0", "")}
    assert licensed_files(files.limit(0)).count() == 0


GNU = """{0} is free software{1} you can redistribute it and/or modify
it under the terms of the GNU {2}General Public License as published by
the Free Software Foundation{3} either version {4} of the License, or
(at your option) any later version.
"""
BSD = """Copyright (c) 2020, Somebody
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.
"""
ENDORSE = """3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""


@pytest.mark.parametrize("mark", ["", " * ", "# "])
def test_wrapped_notices(spark, mark):
    """Notices in their usual line breaks, between lines of made-up prose."""
    notices = [
        ("GPL-2.0", GNU.format("This program", ";", "", ";", "2")), ("GPL-3.0", GNU.format("This program", ":", "", ",", "3")),
        ("GPL-3.0", GNU.format("Sometool", ":", "", ",", "3")), ("AGPL-3.0", GNU.format("This program", ":", "Affero ", ",", "3")),
        ("LGPL-2.1", GNU.format("This library", ";", "Lesser ", ";", "2.1")), ("LGPL-3.0", GNU.format("This library", ":", "Lesser ", ",", "3")),
        ("LGPL-2.0", GNU.format("This library", ";", "Library ", ";", "2")),
        ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991"), ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE\n  Version 3, 19 November 2007"),
        ("BSD-3-Clause", BSD.format(ENDORSE)), ("BSD-2-Clause", BSD.format("")), ("BSD-3-Clause", BSD.split("1. ")[0]),
        ("MIT", "This tool reads tables and writes them again. Released under the MIT License. It was made for a small team of people."),
        ("LicenseRef-all-rights-reserved", "Copyright 2020 Somebody. All rights\nreserved."), (None, "Rights of way are\nreserved for all who walk"),
    ]
    rows = [(i, "".join(mark + x + "\n" for x in (PROSE + text + "\n" + PROSE).split("\n"))) for i, (_, text) in enumerate(notices)]
    rows += [(-1 - i, f"{PROSE}number {i}") for i in range(200)]
    got = {r.row: r.license for r in file_notices(spark.createDataFrame(rows, "row int, text string")).collect()}
    assert [got[i] for i in range(len(notices))] == [name for name, _ in notices]
    assert not any(got[i] for i in got if i < 0)


def test_input_columns_named_like_results_keep_their_values(spark):
    """Made-up files that already have columns of these names."""
    names = ("license", "Similarity", "inherited_from", "input_license")
    rows = [("a/LICENSE", "Released under the MIT License.", *names), ("a/b.txt", "words", *names)]
    got = licensed_files(spark.createDataFrame(rows, ["path", "text", *names])).collect()
    assert [(r.input_input_license, r.input_license, r.input_Similarity, r.input_inherited_from) for r in got] == [("license", "input_license", "Similarity", "inherited_from")] * 2
    assert {r.license for r in got} == {"MIT"}
