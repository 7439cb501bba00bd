"""Finds each file's licence: its own notice, or the licence file of the nearest directory above.

Candidate notices are every line of a file and, as notices wrap over lines and stand
inside longer ones, every run of as many words as a template has; line breaks and
comment marks only part words. Candidates and templates are sparse TF-IDF vectors over
hashed words, compared by their cosine. Of the templates that a file resembles, the one
that says most counts: a full notice outweighs its own first sentence or "All rights
reserved." beside it. What licence files say is then passed down the directory tree by
joins on paths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.columns import set_apart
from pitwall.llm.text import NOT_ALNUM, Texts, slices

_GNU = "GNU General Public License", "GNU Lesser General Public License", "GNU Library General Public License", "GNU Affero General Public License"
#: SPDX name, title and version of the licences whose notices differ in these only.
_GNU_VERSIONS = (
    ("GPL-2.0", _GNU[0], "2"), ("GPL-3.0", _GNU[0], "3"), ("LGPL-2.0", _GNU[2], "2"), ("LGPL-2.1", _GNU[1], "2.1"), ("LGPL-3.0", _GNU[1], "3"), ("AGPL-3.0", _GNU[3], "3"))
_GNU_TERMS = "This {0} is free software: you can redistribute it and/or modify it under the terms of the {1}"
_GNU_NOTICES = (
    "This work is licensed under the {1}, version {2}.",
    "{1} Version {2}",
    _GNU_TERMS + " version {2} as published by the Free Software Foundation",
    _GNU_TERMS + " as published by the Free Software Foundation, either version {2} of the License, or (at your option) any later version.",
)
_BSD = "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. "

#: Notices by which files state a licence, under the licence's SPDX name.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    *((name, notice.format("library" if name[0] == "L" else "program", title, version)) for name, title, version in _GNU_VERSIONS for notice in _GNU_NOTICES),
    # Without a version, any that was published may be chosen.
    ("GPL-1.0-or-later", _GNU_TERMS.format("program", _GNU[0])),
    ("LGPL-2.0-or-later", _GNU_TERMS.format("library", _GNU[1])),
    ("AGPL-3.0-or-later", _GNU_TERMS.format("program", _GNU[3])),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", _BSD + "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products"),
    ("BSD-2-Clause", _BSD + "This software is provided by the copyright holders and contributors as is and any express or implied warranties"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
)
#: Names of files that license their directory, without what follows a dot.
LICENSE_FILES = ("license", "licence", "copying", "copyright", "notice")
BITS = 16
SIMILAR = 0.75
_HELD = 1 << 20


def _lines(batch: pa.Array) -> Iterator[tuple[Texts, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices with each line's document, the distinct (line, word) pairs with how often they occur, all words, and each document's first."""
    for texts in slices(batch, lower=True):
        starts, ends, firsts = texts.words(NOT_ALNUM)
        breaks = np.unique(np.concatenate([texts.offsets[:-1], np.flatnonzero(texts.data[: texts.offsets[-1]] == 10)]))
        line = np.searchsorted(breaks, starts, "right") - 1
        bucket = (texts.hashes(starts, ends) >> np.uint64(64 - BITS)).astype(np.int64)
        pairs, times = np.unique(line << BITS | bucket, return_counts=True)
        yield texts, np.searchsorted(texts.offsets, breaks, "right") - 1, pairs, times, bucket, firsts


def _similar_runs(words: np.ndarray, ends: np.ndarray, length: int, value: np.ndarray, weights: np.ndarray, similar: float) -> tuple[np.ndarray, np.ndarray]:
    """First word and cosine of the runs of `length` words that resemble a template.

    A run ends with its document at the latest; `ends` is where each word's document
    ends. `value` is each word's share in the product with the template.
    """
    to = np.minimum(np.arange(len(words)) + length, ends)
    sums = lambda x: (total := np.concatenate([[0.0], np.cumsum(x)]))[to] - total[:-1]
    product = sums(value)
    # Repeated words only make a run's vector longer: this leaves out none that is similar.
    near = np.flatnonzero(product > 0.999 * similar * np.sqrt(np.maximum(sums(weights[words] ** 2), 1e-9)))
    cosine = np.zeros(len(near))
    for some in np.array_split(np.arange(len(near)), 1 + len(near) * length // _HELD):
        size = to[near[some]] - near[some]
        run = np.repeat(np.arange(len(some)), size)
        at = np.arange(len(run)) + np.repeat(near[some] - np.cumsum(size) + size, size)
        pairs, times = np.unique(run << BITS | words[at], return_counts=True)
        norm = np.sqrt(np.bincount(pairs >> BITS, (times * weights[pairs & ((1 << BITS) - 1)]) ** 2, len(some)))
        cosine[some] = product[near[some]] / np.maximum(norm, 1e-9)
    return near, cosine


def word_weights(files: DataFrame) -> np.ndarray:
    """Inverse document frequency of each of 65,536 word hashes, over the lines of all files."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, lines = np.zeros(1 << BITS, np.int64), 0
        for batch in batches:
            for _, document, pairs, *_ in _lines(batch.column("text")):
                total += np.bincount(pairs & ((1 << BITS) - 1), minlength=1 << BITS)
                lines += len(document)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"word": pa.array(np.append(used, -1)), "n": pa.array(np.append(total[used], lines))})

    found = files.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    n = {x.word: x.n for x in found}
    out = np.full(1 << BITS, np.log(1 + n.pop(-1, 0)) + 1)
    for word, many in n.items():
        out[word] -= np.log(many)
    return out


def file_notices(files: DataFrame, templates=TEMPLATES, similar: float = SIMILAR) -> DataFrame:
    """Adds `license` and `similarity` of each file's notice that says most; null and 0 where nothing resembles a template."""
    weights = word_weights(files)
    table, lengths = np.zeros((len(templates), 1 << BITS)), np.zeros(len(templates), np.int64)
    for i, (_, notice) in enumerate(templates):
        for _, _, pairs, times, own, _ in _lines(pa.array([notice])):
            lengths[i] = len(own)
            words = pairs & ((1 << BITS) - 1)
            table[i, words] = times * weights[words]
    says = np.linalg.norm(table, axis=1)
    table /= says[:, None]
    words = np.flatnonzero(table.any(0))
    column = np.full(1 << BITS, len(words))
    column[words] = np.arange(len(words))
    held = files.sparkSession.sparkContext.broadcast((weights, column, np.pad(table[:, words], ((0, 0), (0, 1)))))
    names = np.array([name for name, _ in templates], object)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, column, table = held.value
        for batch in batches:
            most, best, which = np.zeros(batch.num_rows), np.zeros(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            for texts, document, pairs, times, words, firsts in _lines(batch.column("text")):
                line, word = pairs >> BITS, pairs & ((1 << BITS) - 1)
                value = times * weights[word]
                norm = np.maximum(np.sqrt(np.bincount(line, value**2, len(document))), 1e-9)
                known = np.flatnonzero(column[word] < table.shape[1] - 1)
                line, value, place = line[known], value[known], column[word[known]]
                of, places, weight = np.repeat(np.arange(len(texts)), np.diff(firsts)), column[words], weights[words]
                own = np.arange(len(texts)) + texts.first
                for i, vector in enumerate(table):
                    top = np.zeros(len(texts))
                    np.maximum.at(top, document, np.bincount(line, value * vector[place], len(document)) / norm)
                    runs, cosine = _similar_runs(words, firsts[1:][of], lengths[i], weight * vector[places], weights, similar)
                    np.maximum.at(top, of[runs], cosine)
                    said = np.where(top >= similar, top**2 * says[i], 0)
                    better = said > most[own]
                    most[own[better]], best[own[better]], which[own[better]] = said[better], top[better], i
            found = most > 0
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(np.where(found, names[which], None), pa.string()), pa.array(np.where(found, np.minimum(best, 1), 0.0))], ["row", "license", "similarity"])

    files = set_apart(files, "license", "similarity")
    out = files.select("text", F.struct(*files.columns).alias("row"))
    return out.mapInArrow(scan, f"row {out.schema['row'].dataType.simpleString()}, license string, similarity double").select("row.*", "license", "similarity")


def licensed_files(files: DataFrame, templates=TEMPLATES) -> DataFrame:
    """The licence of each file (`path`, `text`): all columns but the text, and license, similarity, inherited_from.

    A file without a notice of its own takes the licence of the nearest directory above
    it, or its own directory, that has a licence file with a known notice;
    `inherited_from` is that directory, else null. Several licence files of a directory
    that disagree give their names, sorted and joined by " AND ". A null path inherits
    nothing. Input columns named like results become `input_license` and so on.
    """
    files = set_apart(files, "license", "similarity", "inherited_from")
    found = file_notices(files, templates).drop("text").checkpoint()
    directory = F.when(F.instr("path", "/") > 0, F.regexp_replace("path", "(?s)/[^/]*$", "")).otherwise(F.when(F.col("path").isNotNull(), ""))
    found = found.withColumn("_in", directory)
    name = F.lower(F.substring_index(F.substring_index("path", "/", -1), ".", 1))
    grants = (found.where(name.isin(*LICENSE_FILES) & F.col("license").isNotNull()).groupBy(F.col("_in").alias("_above"))
              .agg(F.array_join(F.array_sort(F.collect_set("license")), " AND ").alias("_granted")))
    # Directories are few beside files: each is resolved once, whatever number of files it has.
    steps = F.split("_in", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda k: F.array_join(F.slice(steps, 1, k), "/"))
    nearest = (found.select("_in").where("_in is not null").distinct().select("_in", F.explode(F.array_distinct(above)).alias("_above")).join(grants, "_above")
               .groupBy("_in").agg(F.max_by(F.struct("_above", "_granted"), F.length("_above")).alias("_near")))
    own = F.col("license").isNotNull()
    return (found.join(nearest, "_in", "left").select(
        *[x for x in found.columns if x not in ("_in", "license", "similarity")], F.coalesce("license", "_near._granted").alias("license"), "similarity",
        F.when(~own, F.col("_near._above")).alias("inherited_from")))
