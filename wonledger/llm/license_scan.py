"""Licences of files: notices matched to templates, else inherited.

Every sentence that speaks of a licence is a notice, also one that is wrapped over
the lines of a comment or paragraph. Notices and licence templates become sparse
TF-IDF vectors over the templates' words; a file's licence is the template with the
highest cosine among its notices. Licence files are first compared as a whole with
the full licence texts. Files without a notice of their own take the licence of the
nearest directory above them that has a licence file.
"""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wonledger.llm.session import stored

#: Lowest cosine that counts as a match.
MIN_COSINE = 0.5
#: Lowest cosine at which a licence file is a full licence text.
MIN_WHOLE_COSINE = 0.9
#: Names of files whose licence holds for their directory, such as LICENSE-MIT or COPYING.LESSER.
LICENSE_FILES = r"(?i)^(?:licen[sc]e|copying)(?:[-_](?:[a-z0-9+_-]|\.(?=[0-9]))+)?(?:\.(?:txt|md|rst|lesser|lib))?$"
#: Words that make a sentence a notice.
NOTICE = r"(?i)licen[sc]|copying|public domain|redistribution|copyright|endorse or promote"

#: Where one notice ends and the next begins.
SENTENCES = r"\n|(?<=[.!?;])\s+(?=(?:[*-]\s+)?\p{Lu})"
#: Signs that open, continue or close a comment at the start of a line.
COMMENT = r"(?m)^[ \t]*(?:/\*+|\*+/?|//+|#+|;+|--+|%+|<!--)[ \t]*"
#: Lines that are a sentence of their own, whatever stands before them.
WHOLE_LINE = r"(?m)^[^\p{L}\n]*(\p{Lu}[^\n]*[.!])[ \t]*(?:\*+/|-->)?[ \t]*$"

#: Lines that name a licence by its SPDX identifier.
SPDX_LINE = r"SPDX-License-Identifier:[ \t]*[\w.+() \t-]+"

#: Full licence texts, one file each.
TEXTS = Path(__file__).with_name("licenses")
#: A licence that differs from another one in few words is told by its name.
NO_WHOLE = r"(?is)\A.{0,200}affero"

_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
           "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")

#: Short notices of common licences, as their stewards recommend them.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software under the MIT License"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "free software: you can redistribute it and/or modify it under the terms of the GNU General Public License version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("GPL-2.0", _HEADER.format("General Public License", "2")),
    ("GPL-3.0", _HEADER.format("General Public License", "3")),
    ("LGPL-2.1", _HEADER.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", _HEADER.format("Lesser General Public License", "3")),
    ("AGPL-3.0", _HEADER.format("Affero General Public License", "3")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD 3-Clause License."),
    ("BSD-2-Clause", "Use of this source code is governed by a BSD 2-Clause License."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                     "products derived from this software without specific prior written permission."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
)

#: Licences that say all that another one says, and more.
EXTENDED = {"BSD-2-Clause": "BSD-3-Clause"}
#: Each licence as an SPDX line names it; those of the GNU project also say whether later versions hold.
SPDX_TEMPLATES = tuple(
    (name, f"SPDX-License-Identifier: {name}{ending}") for name in sorted({name for name, _ in TEMPLATES} | {"LGPL-2.1"})
    for ending in (("", "-only", "-or-later") if "GPL" in name else ("",)))


def _terms(text: Column) -> Column:
    """Lower-case words and version numbers."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z]+(?:-[a-z]+)*|[0-9]+(?:\.[0-9]+)*"), F.lit(0))


def _notices(text: Column) -> Column:
    """The sentences of a text, with wrapped lines joined, and its one-sentence lines."""
    marked = F.regexp_replace(F.regexp_replace(text, r"\r\n?", "\n"), COMMENT, "\x01")
    marked = F.regexp_replace(marked, r"(?m)^\x01?[ \t*/>-]*$", "")
    comments = F.regexp_replace(marked, r"(?m)^(\x01[^\n]*)\n(?=\x01)", "$1 ")
    joined = F.regexp_replace(comments, r"(?m)^([^\x01\n][^\n]*)\n(?=[^\x01\n])", "$1 ")
    sentences = F.split(F.translate(joined, "\x01", ""), SENTENCES)
    return F.array_distinct(F.concat(
        sentences, F.regexp_extract_all(text, F.lit(WHOLE_LINE), F.lit(1)), F.regexp_extract_all(text, F.lit(SPDX_LINE), F.lit(0))))


def full_texts() -> list[tuple[str, str]]:
    """(license, text) of the full licence texts."""
    return [(path.stem, path.read_text(encoding="utf-8")) for path in sorted(TEXTS.glob("*.txt"))]


def match_notices(notices: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES + SPDX_TEMPLATES,
                  text: str = "notice", least: float = MIN_COSINE) -> DataFrame:
    """(notice, license, cosine) of distinct ``notices`` that match a template.

    The column ``text`` holds the words, ``notice`` names the row.

    Words outside the templates only lengthen a notice's vector, as if they
    stood in one template; so long prose around a licence word matches nothing.
    """
    spark = notices.sparkSession
    known = spark.createDataFrame([(i, *t) for i, t in enumerate(templates)], "id int, license string, text string")
    words = known.select("id", "license", F.explode(_terms(F.col("text"))).alias("term")).groupBy("id", "license", "term").count()
    idf = words.groupBy("term").agg((F.log(F.lit(len(templates)) / F.count(F.lit(1))) + 1).alias("idf"))
    vectors = words.join(idf, "term").withColumn("weight", F.col("count") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy("id")))
    vectors = vectors.withColumn("weight", F.col("weight") / norm).select("id", "license", "term", "weight")
    unknown = F.log(F.lit(float(len(templates)))) + 1
    counted = notices.select("notice", F.explode(_terms(F.col(text))).alias("term")).groupBy("notice", "term").count()
    sides = counted.join(F.broadcast(idf), "term", "left").withColumn("tfidf", F.col("count") * F.coalesce("idf", unknown))
    length = sides.groupBy("notice").agg(F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("length"))
    dots = sides.join(F.broadcast(vectors), "term").groupBy("notice", "id", "license").agg(
        F.sum(F.col("tfidf") * F.col("weight")).alias("dot"))
    scored = dots.join(length, "notice").select("notice", "license", (F.col("dot") / F.col("length")).alias("cosine"))
    return scored.filter(F.col("cosine") >= least).groupBy("notice").agg(
        F.max(F.struct("cosine", "license")).alias("best")).select("notice", "best.license", "best.cosine")


def scan_licenses(files: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES + SPDX_TEMPLATES) -> DataFrame:
    """One row per row of ``files`` (file_id, path, text): file_id, path,
    license, cosine and found_in (the path whose notice gave the licence).

    Null texts hold no notice. Without a notice of its own or a licence file
    above it, and for a null path without a notice, a file's licence is null.
    Where several notices match equally well, the first licence name by code
    point order from the end wins.
    """
    lines = files.select("file_id", "path", F.explode(_notices(F.col("text"))).alias("notice")).filter(F.col("notice").rlike(NOTICE))
    lines = stored(lines.withColumn("notice", F.trim("notice")), "notices")
    matched = match_notices(lines.select("notice").distinct(), templates)
    name = F.element_at(F.split("path", "/"), -1)
    texts = stored(files.filter(name.rlike(LICENSE_FILES) & F.col("text").rlike(NOTICE) & ~F.col("text").rlike(NO_WHOLE)).select(
        "file_id", "path", F.sha2("text", 256).alias("notice"), "text"), "license-files")
    whole = match_notices(texts.select("notice", "text").dropDuplicates(["notice"]), full_texts(), "text", MIN_WHOLE_COSINE)
    found = lines.join(matched, "notice").withColumn("whole", F.lit(False)).unionByName(
        texts.drop("text").join(whole, "notice").withColumn("whole", F.lit(True)))
    best = found.groupBy("file_id", "path").agg(
        F.max(F.struct("whole", "cosine", "license")).alias("own"),
        F.collect_set(F.when(F.col("license").isin(*EXTENDED.values()), F.col("license"))).alias("extending"))
    extended = F.create_map(*[F.lit(x) for pair in EXTENDED.items() for x in pair])[F.col("own.license")]
    own = stored(best.select("file_id", "path", F.col("own").withField("license", F.when(
        F.array_contains("extending", extended), extended).otherwise(F.col("own.license"))).alias("own")), "own-licenses")
    holders = own.filter(name.rlike(LICENSE_FILES)).groupBy(F.regexp_replace("path", "[^/]*$", "").alias("directory")).agg(
        F.max(F.struct("own.cosine", "own.license", "path")).alias("holder"))
    # Directories without their own licence file look upwards; files only join their directory.
    directory = F.regexp_replace("path", "[^/]*$", "")
    directories = files.select(directory.alias("of")).filter("of IS NOT NULL").distinct()
    parts = F.split("of", "/")
    above = directories.select("of", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(parts) - 1),
        lambda n: F.when(n == 0, F.lit("")).otherwise(F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))))).alias("directory"))
    nearest = above.join(holders, "directory").groupBy("of").agg(
        F.max_by("holder", F.length("directory")).alias("holder"))
    named = files.select("file_id", "path", directory.alias("of")).join(nearest, "of", "left")
    return named.alias("f").join(own.alias("o"), F.expr("f.file_id <=> o.file_id AND f.path <=> o.path"), "left").select(
        "f.file_id", "f.path", F.coalesce("own.license", "holder.license").alias("license"),
        F.coalesce("own.cosine", "holder.cosine").alias("cosine"),
        F.when(F.col("own").isNotNull(), F.col("f.path")).otherwise(F.col("holder.path")).alias("found_in"))
