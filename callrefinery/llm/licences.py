"""Licence scans: notices and licence files matched to templates, and inherited down the directory tree.

Every line and comment block of a file that speaks of a licence, and the whole text of a
licence file, is compared with known notices and licence texts by the cosine of sparse
TF-IDF vectors.  A file without a
match takes the licence of the nearest directory above it (its own first) that has a
licence file.  Lines, words and directories are ordinary rows, joined and grouped by
Spark; only the templates, a short list, are shared with every task.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .licence_texts import TEXTS

Templates = Sequence[tuple[str, str]]
#: Usual short notices and whole texts, each after its SPDX identifier.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-2-Clause", "Licensed under the Simplified BSD 2-Clause License"),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("ISC", "Licensed under the ISC License"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "Dedicated to the public domain under Creative Commons CC0 1.0 Universal"),
    ("CC-BY-4.0", "Licensed under Creative Commons Attribution CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under Creative Commons Attribution ShareAlike CC BY SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("Proprietary", "All rights reserved."),
    *TEXTS,
)
#: Counts only where no other licence matches, as many open licences say it too.
RESERVED = "Proprietary"
SIMILARITY = 0.6

_SPEAKS = r"(?i)licen[cs]e|copyright|rights reserved|spdx|public domain|hereby granted|redistribution|creative commons"
_WORD = r"[\p{L}]+|\d+(?:\.\d+)?"
#: Adjoining lines that begin with a comment mark.
_COMMENT = r"(?m)(?:^[ \t]*+(?:#|//|/?\*|--|;|<!--|%)[^\n]*+\n?+)++"
#: Base names of files that hold the licence of their directory.
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([._-][^/]*)?$"


def _folder(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def _name(path: Column) -> Column:
    return F.regexp_extract(path, "[^/]*$", 0)


def _template_weights(templates: Templates) -> tuple[list[tuple[str, float, list[float]]], float]:
    """(word, inverse document frequency, its share in each unit template vector), and the frequency of unknown words."""
    words = [Counter(re.findall(r"[^\W\d_]+|\d+(?:\.\d+)?", t.lower())) for _, t in templates]
    idf = {w: math.log((1 + len(words)) / (1 + sum(w in t for t in words))) + 1 for w in set().union(*words)}
    lengths = [math.sqrt(sum((n * idf[w]) ** 2 for w, n in t.items())) for t in words]
    return [(w, idf[w], [t[w] * idf[w] / size for t, size in zip(words, lengths)]) for w in sorted(idf)], math.log(1 + len(words)) + 1


def matched_licences(files: DataFrame, templates: Templates = TEMPLATES, similarity: float = SIMILARITY) -> DataFrame:
    """(path, licence, similarity) of the best match in each file of (path, text) that has one."""
    spark = files.sparkSession
    whole = _name(F.col("path")).rlike(LICENCE_FILE)
    parts = F.concat(F.split("text", "\n"), F.regexp_extract_all("text", F.lit(_COMMENT), F.lit(0)))
    lines = F.filter(parts, lambda part: part.rlike(_SPEAKS))
    passages = files.select("path", F.explode(F.when(whole, F.array_append(lines, F.col("text"))).otherwise(lines)).alias("passage")).distinct()
    weights, unknown = _template_weights(templates)
    table = spark.createDataFrame(weights, "word string, idf double, shares array<double>")
    words = (
        # Words carry a hash of their passage, not its text, which may be long.
        passages.select("path", F.xxhash64("passage").alias("mark"), F.explode(F.regexp_extract_all(F.lower("passage"), F.lit(_WORD), F.lit(0))).alias("word"))
        .groupBy("path", "mark", "word").agg(F.count("*").alias("n"))
        .join(table, "word", "left")
        .withColumn("weight", F.col("n") * F.coalesce("idf", F.lit(unknown)))
    )
    names = [name for name, _ in templates]
    sums = words.groupBy("path", "mark").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("size"),
        *(F.coalesce(F.sum(F.col("weight") * F.col("shares")[i]), F.lit(0.0)).alias(f"t{i}") for i in range(len(names))),
    )
    # Equal similarities go to the template listed first; null where no template is similar enough.
    cosines = [F.col(f"t{i}") / F.col("size") for i in range(len(names))]
    best = F.array_max(F.array(*(
        F.when(cosine >= similarity, F.struct(F.lit(name != RESERVED).alias("named"), cosine.alias("similarity"), F.lit(-i).alias("order"), F.lit(name).alias("licence")))
        for i, (name, cosine) in enumerate(zip(names, cosines))
    )))
    return (
        sums.select("path", best.alias("best")).where("best is not null")
        .groupBy("path").agg(F.max("best").alias("best"))
        .select("path", F.col("best.licence").alias("licence"), F.col("best.similarity").alias("similarity"))
    )


def scan_licences(files: DataFrame, templates: Templates = TEMPLATES, similarity: float = SIMILARITY) -> DataFrame:
    """Licence of every row of (path, text, ...): path, licence, similarity, inherited_from.

    ``inherited_from`` is null for a match in the file itself, else the licence file's
    path; several in one directory are settled by similarity, then by path.  A file with
    neither has a null licence, as has a null path.  Rows with one path share its matches.
    """
    own = matched_licences(files.where("path is not null"), templates, similarity)
    above = (
        own.where(_name(F.col("path")).rlike(LICENCE_FILE)).groupBy(_folder(F.col("path")).alias("above"))
        .agg(F.min(F.struct((-F.col("similarity")).alias("order"), "path", "licence", "similarity")).alias("file"))
    )
    steps = F.split("folder", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, F.lit(1), n), "/"))
    nearest = (
        files.where("path is not null").select(_folder(F.col("path")).alias("folder")).distinct()
        .select("folder", F.explode(F.array_distinct(F.when(F.col("folder") == "", F.array(F.lit(""))).otherwise(ancestors))).alias("above"))
        .join(above, "above").groupBy("folder").agg(F.max_by("file", F.length("above")).alias("file"))
    )
    joined = files.select("path", _folder(F.col("path")).alias("folder")).join(own, "path", "left").join(nearest, "folder", "left")
    found = F.col("licence").isNotNull()
    return joined.select(
        "path",
        F.coalesce("licence", "file.licence").alias("licence"),
        F.coalesce("similarity", "file.similarity").alias("similarity"),
        F.when(~found, F.col("file.path")).alias("inherited_from"),
    )
