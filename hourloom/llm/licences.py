"""Licence scans of file trees.

Files that speak of licensing are compared with licences by the cosine of
TF-IDF vectors: the whole file, its leading comment, its paragraphs and its
lines with the full texts of common licences and with the notices that refer to
them. What says most counts: an SPDX line, then a full text, then a notice; "All
rights reserved", which many free licences contain too, counts only alone. Of
equal kinds the nearest match above a limit is the file's own licence. Licence files (LICENSE,
COPYING and the like) also give their licence to the directory they lie in. A
file without a licence of its own takes that of its nearest ancestor directory
that has one, found by joining all its ancestors' paths.

Only SQL functions are used. Vectors are sparse rows (passage, term, weight);
licence texts and notices are a fixed short list.

Defined results: NULL text counts as empty, a NULL path as a file at the root;
of equally near notices the first by name wins, and of several licence files
in a directory the nearest match; repeated rows give repeated results; an
empty table gives no rows.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from hourloom.llm.common import text_or_empty, written

#: The GNU licences by name and version: all are referred to in the same words.
_GNU = (
    ("GPL-1.0", "General Public License", "1"),
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.0", "Library General Public License", "2"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
_FREE_DOCUMENT = "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License, Version {}"
_CREATIVE_COMMONS = (
    ("CC-BY-4.0", "Attribution"),
    ("CC-BY-SA-4.0", "Attribution-ShareAlike"),
    ("CC-BY-NC-4.0", "Attribution-NonCommercial"),
    ("CC-BY-ND-4.0", "Attribution-NoDerivatives"),
    ("CC-BY-NC-SA-4.0", "Attribution-NonCommercial-ShareAlike"),
    ("CC-BY-NC-ND-4.0", "Attribution-NonCommercial-NoDerivatives"),
)
#: Notices by SPDX identifier: how headers and licence files name a licence.
NOTICES = (
    *((spdx, _GNU_HEADER.format(name, version)) for spdx, name, version in _GNU),
    *((spdx, f"Licensed under the GNU {name}, version {version}") for spdx, name, version in _GNU),
    *((f"GFDL-{version}", _FREE_DOCUMENT.format(version)) for version in ("1.2", "1.3")),
    *((spdx, f"This work is licensed under a Creative Commons {name} 4.0 International License") for spdx, name in _CREATIVE_COMMONS),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "MPL-1.1",
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file except '
        "in compliance with the License. You may obtain a copy of the License at https://www.mozilla.org/MPL/",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
        "with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("ISC", "Licensed under the ISC License"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal public domain dedication"),
    ("Proprietary", "All rights reserved"),
)
#: A passage speaks of licensing if it has one of these.
CUES = r"(?i)licen[sc]|permission (?:is|to)|redistribution|rights reserved|public domain"
LICENCE_FILE = r"(?i)^(licen[sc]es?|copying|notice|unlicense)([.-].*)?$"
LEAST_COSINE = 0.7
#: Full texts share much of their wording, and with any other long text.
LEAST_TEXT_COSINE = 0.9
#: What an SPDX line states: one identifier or an expression of several.
_SPDX_ID = r"\(*[A-Za-z0-9](?:[\w.+-]*[\w+])?\)*"
SPDX_LINE = rf"SPDX-License-Identifier:[ \t]*({_SPDX_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_ID})*)"
#: The kinds of statements, by how much they say.
DECLARED, FULL_TEXT, NOTICE, RESERVED = range(4)
#: The first line that is neither blank nor marked as a comment.
_AFTER_HEADER = r"(?m)^(?![ \t]*(?:#|//|/?\*|--|;|%|\r?$))"
_BLOCK_COMMENT = r'(?s)^\s*(?:/\*.*?\*/|<!--.*?-->|""".*?""")'
_BREAK = r"[^\p{L}\p{N}]+"


def terms(text: Column) -> Column:
    """Lower-case words and numbers of a text."""
    return F.filter(F.split(F.lower(text), _BREAK), lambda t: t != "")


def full_texts() -> list[tuple[str, str]]:
    """Common licences: SPDX identifier and text."""
    files = resources.files("hourloom.llm").joinpath("licence_texts").iterdir()
    return sorted((f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in files if f.name.endswith(".txt"))


def pieces(text: Column) -> Column:
    """What of a file is compared: all of it, its leading comment, its
    paragraphs (a line of comment marks alone ends one too) and its lines."""
    header = F.substring(text, F.lit(1), F.regexp_instr(text, F.lit(_AFTER_HEADER)) - 1)
    whole = F.array(text, header, F.regexp_extract(text, _BLOCK_COMMENT, 0))
    return F.concat(whole, F.split(text, "\n"), F.split(text, r"\n[^\p{L}\p{N}\n]*\n"))


def _vectors(passages: DataFrame, key: str, idf: DataFrame, unseen: Column) -> DataFrame:
    """Unit vectors: (key, term, weight), weight = count * idf / norm.

    Terms outside the notices get the weight of a term no file has.
    """
    counts = passages.select(key, F.explode("terms").alias("term")).groupBy(key, "term").count()
    weighted = counts.join(F.broadcast(idf), "term", "left").withColumn("weight", F.col("count") * F.coalesce("idf", unseen))
    norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(W.partitionBy(key)))
    return weighted.select(key, "term", (F.col("weight") / norm).alias("weight"))


def own_licences(files: DataFrame) -> DataFrame:
    """The best match for each distinct text: text_key, and ``best`` with kind,
    far (the cosine, negative) and licence; the least is the best.

    ``files`` has text and text_key.
    """
    spark = files.sparkSession
    known = [(FULL_TEXT, *t) for t in full_texts()] + [(RESERVED if n[0] == "Proprietary" else NOTICE, *n) for n in NOTICES]
    notices = spark.createDataFrame([(i, *n) for i, n in enumerate(known)], "notice int, kind int, licence string, text string")
    notices = notices.select("notice", "kind", "licence", terms(F.col("text")).alias("terms"))
    vocabulary = F.array_distinct(terms(F.lit(" ".join(text for *_, text in known))))
    # document frequencies of the notices' terms over all files
    wanted = spark.range(1).select(F.explode(vocabulary).alias("term"))
    words = files.select(F.explode(F.array_distinct(F.split(F.lower("text"), _BREAK))).alias("term"))
    seen = words.join(F.broadcast(wanted), "term", "left_semi").groupBy("term").count()
    total = files.count()
    scale = F.lit(float(total + 1))
    idf = wanted.join(seen, "term", "left")
    idf = written(idf.select("term", (F.log(scale / (F.coalesce("count", F.lit(0)) + 1)) + 1).alias("idf")), "idf")
    unseen = F.log(scale) + 1

    speaking = files.filter(F.col("text").rlike(CUES)).select("text_key", "text")
    passages = speaking.select("text_key", F.explode(F.array_distinct(F.filter(pieces(F.col("text")), lambda p: p.rlike(CUES)))).alias("passage"))
    distinct = written(passages.select("passage").distinct().select(F.xxhash64("passage").alias("passage_key"), terms(F.col("passage")).alias("terms")), "passages")
    left = _vectors(distinct, "passage_key", idf, unseen)
    right = _vectors(notices, "notice", idf, unseen).withColumnRenamed("weight", "notice_weight")
    cosine = (
        left.join(F.broadcast(right), "term")
        .groupBy("passage_key", "notice")
        .agg(F.sum(F.col("weight") * F.col("notice_weight")).alias("cosine"))
        .filter(F.col("cosine") >= LEAST_COSINE)
        .join(F.broadcast(notices.select("notice", "kind", "licence")), "notice")
        .filter((F.col("kind") != FULL_TEXT) | (F.col("cosine") >= LEAST_TEXT_COSINE))
    )
    # least by (kind, -cosine, name): the nearest, then the first by name
    nearest = F.min(F.struct("kind", (-F.round("cosine", 6)).alias("far"), "licence")).alias("best")
    by_passage = cosine.groupBy("passage_key").agg(nearest)
    found = passages.select("text_key", F.xxhash64("passage").alias("passage_key")).join(by_passage, "passage_key")
    # "-only" and "-or-later" don't name another licence
    stated = F.regexp_replace(F.regexp_extract("text", SPDX_LINE, 1), r"(GPL|GFDL)-([\d.]+)(?:-only|-or-later|\+)", "$1-$2")
    declared = speaking.select("text_key", F.struct(F.lit(DECLARED).alias("kind"), F.lit(-1.0).alias("far"), stated.alias("licence")).alias("best"))
    every = found.select("text_key", "best").union(declared.filter(F.col("best.licence") != ""))
    return every.groupBy("text_key").agg(F.min("best").alias("best"))


def scan(files: DataFrame, path: str = "path", text: str = "text", file_id: str = "doc_id") -> DataFrame:
    """One row per file: file_id, path, licence, cosine, inherited_from.

    ``licence`` is NULL when neither the file nor an ancestor directory states
    one; ``inherited_from`` is that directory, NULL for a licence of its own.
    """
    body = text_or_empty(text)
    own = own_licences(files.select(body.alias("text"), F.xxhash64(body).alias("text_key")))
    named = files.select(
        F.col(file_id).alias("file_id"), F.regexp_replace(F.coalesce(F.col(path), F.lit("")), "^/+", "").alias("path"), F.xxhash64(body).alias("text_key")
    )
    stated = written(
        named.join(own, "text_key", "left")
        .withColumns({"licence": F.col("best.licence"), "cosine": -F.col("best.far")})
        .withColumn("directory", F.regexp_replace("path", "/?[^/]*$", ""))
        .withColumn("name", F.element_at(F.split("path", "/"), -1)),
        "stated_licences",
    )
    directories = (
        stated.filter(F.col("licence").isNotNull() & F.col("name").rlike(LICENCE_FILE))
        .groupBy("directory")
        .agg(F.min("best").alias("best"))
        .select(F.col("directory").alias("ancestor"), F.col("best.licence").alias("directory_licence"), (-F.col("best.far")).alias("directory_cosine"))
    )
    # each directory's nearest ancestor with a licence; files then join by directory
    parts = F.filter(F.split("directory", "/"), lambda p: p != "")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    inherited = (
        stated.select("directory").distinct()
        .select("directory", F.explode(ancestors).alias("ancestor"))
        .join(directories, "ancestor")
        .groupBy(F.col("directory").alias("of"))
        .agg(F.max_by(F.struct("ancestor", "directory_licence", "directory_cosine"), F.length("ancestor")).alias("near"))
    )
    has_own = F.col("licence").isNotNull()
    return stated.join(inherited, F.col("directory") == F.col("of"), "left").select(
        "file_id",
        "path",
        F.coalesce("licence", "near.directory_licence").alias("licence"),
        F.coalesce("cosine", "near.directory_cosine").alias("cosine"),
        F.when(~has_own, F.col("near.ancestor")).alias("inherited_from"),
    )
