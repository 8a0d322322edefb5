"""License scans: which licence each file of a tree is under.

Notices in files, and the text of licence files, are compared with licence templates by the cosine
of their TF-IDF vectors. A file without a notice of its own takes the licence of the nearest folder
above it that has a licence file. All of it is DataFrame functions; the same notice is compared
once, however many files carry it.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.session import new_path

# Cosine from which a notice counts as the template's licence.
LEAST_LIKENESS = 0.6

# Every name is put into every wording, so that only the name decides between close variants.
_WORDINGS = ("{}", "Licensed under {}.", "Released under {}.", "This work is licensed under {}.")
_NAMES = (
    ("Apache-1.1", "the Apache License, Version 1.1"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-2-Clause", "the Simplified BSD License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("BSD-3-Clause", "the New BSD License"),
    ("BSL-1.0", "the Boost Software License, Version 1.0"),
    ("CC0-1.0", "the Creative Commons CC0 1.0 Universal Public Domain Dedication"),
    ("CC0-1.0", "CC0 1.0"),
    ("EPL-1.0", "the Eclipse Public License, Version 1.0"),
    ("EPL-2.0", "the Eclipse Public License, Version 2.0"),
    ("ISC", "the ISC License"),
    ("MIT", "the MIT License"),
    ("MPL-1.1", "the Mozilla Public License, v. 1.1"),
    ("MPL-2.0", "the Mozilla Public License, v. 2.0"),
)
# Licence, name, version and date of the GNU licences; without a version the name stands for the family.
_GNU = (
    ("AGPL", "GNU Affero General Public License", "3", "19 November 2007"),
    ("GPL", "GNU General Public License", "1", "February 1989"),
    ("GPL", "GNU General Public License", "2", "June 1991"),
    ("GPL", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL", "GNU Library General Public License", "2", "June 1991"),
    ("LGPL", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL", "GNU Lesser General Public License", "3", "29 June 2007"),
)
_CC_VERSIONS = (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International"))
_CC_TERMS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
# Notices with a wording of their own.
_HEADERS = (
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published by"
    " the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)


def notice_templates() -> list[tuple[str, str]]:
    """``licence, text`` of the notices by which public licences are usually applied."""
    names, headers = list(_NAMES), list(_HEADERS)
    for family, name, version, date in _GNU:
        licence = f"{family}-{version}" if "." in version else f"{family}-{version}.0"
        names += [(licence, f"the {name}, version {version}"), (licence, f"the {family}v{version}"), (licence, f"the {family} {version}")]
        names.append((family, f"the {name}"))
        headers += [(licence, f"{name} Version {version}, {date}"), (licence, _GNU_HEADER.format(name, version))]
    for version, port in _CC_VERSIONS:
        for short, terms in _CC_TERMS:
            licence = f"CC-{short}-{version}"
            names += [(licence, f"a Creative Commons {terms} {version} {port} License"), (licence, f"CC {short} {version}")]
            headers += [(licence, f"{terms} {version} {port}"), (licence, f"Creative Commons {terms} {version} {port} Public License")]
    return headers + [(licence, wording.format(name)) for licence, name in names for wording in _WORDINGS]


def licence_texts() -> list[tuple[str, str]]:
    """``licence, text`` of whole licence files, which the folder ``licences`` holds by name."""
    files = (f for f in resources.files(__package__).joinpath("licences").iterdir() if f.name.endswith(".txt"))
    return sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files)


_LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([._-].*)?$"
_NOTICE = r"(?i)licen[cs]|copyright|permission is hereby granted|spdx|\battribution(-\w+)* [1-4]\.[05]"
# Lines before and after a notice line that are compared together with it.
_SPANS = ((0, 0), (0, 1), (1, 0), (1, 1), (1, 2), (2, 2))
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}]*\n"
_SPDX_NAME = r"\(*\w[\w.:-]*\+?\)*"
_SPDX = rf"(?i:SPDX-License-Identifier):[ \t]*({_SPDX_NAME}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_NAME})*)"


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _notices(text: Column) -> Column:
    """Column: the parts of a text that may be licence notices.

    These are the lines that mention a licence, runs of their neighbours, as notices are often wrapped,
    and their whole paragraphs. Lines without a letter or digit part paragraphs.
    """

    def runs(lines: Column) -> Column:
        def around(i: Column) -> Column:
            starts = [(F.greatest(i - before, F.lit(0)), i + after) for before, after in _SPANS]
            return F.array(*(F.array_join(F.slice(lines, start + 1, end - start + 1), "\n") for start, end in starts))

        places = F.filter(F.transform(lines, lambda line, i: F.when(line.rlike(_NOTICE), i)), lambda i: i.isNotNull())
        return F.array_append(F.flatten(F.transform(places, around)), F.array_join(lines, "\n"))

    paragraphs = F.filter(F.split(text, _PARAGRAPH_BREAK), lambda p: p.rlike(_NOTICE))
    return F.when(text.rlike(_NOTICE), F.array_distinct(F.flatten(F.transform(F.transform(paragraphs, lambda p: F.split(p, "\n")), runs))))


def notice_licences(notices: DataFrame, templates: DataFrame, least: float = LEAST_LIKENESS) -> DataFrame:
    """``notice_id, licence, likeness`` for each distinct notice (notice_id, notice) that is like a template.

    ``templates`` has ``licence, text``. Terms are weighted by how few templates have them; a term that
    none has weighs most. Of equally like templates the first by name counts. An SPDX line names its
    licence itself, which is taken as written.
    """
    notices = notices.select("notice_id", "notice").dropDuplicates(["notice_id"]).withColumn("spdx", F.regexp_extract("notice", _SPDX, 1))
    named = notices.filter("spdx != ''").select("notice_id", F.col("spdx").alias("licence"), F.lit(1.0).alias("likeness"))
    numbered = templates.distinct().select("licence", F.xxhash64("licence", "text").alias("template"), F.explode(_terms(F.col("text"))).alias("term"))
    counted = numbered.groupBy("licence", "template", "term").agg(F.count("*").alias("n"))
    total = templates.distinct().count()
    rarity = counted.groupBy("term").agg((F.log((1.0 + total) / (1 + F.count("*"))) + 1).alias("idf"))
    weighted = counted.join(rarity, "term").withColumn("weight", F.col("n") * F.col("idf"))
    lengths = weighted.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    vectors = weighted.join(lengths, "template").select("licence", "template", "term", (F.col("weight") / F.col("length")).alias("part"))

    terms = notices.filter("spdx = ''").select("notice_id", F.explode(_terms(F.col("notice"))).alias("term"))
    terms = terms.groupBy("notice_id", "term").agg(F.count("*").alias("n")).join(F.broadcast(rarity), "term", "left")
    terms = terms.withColumn("weight", F.col("n") * F.coalesce("idf", F.log(F.lit(1.0 + total)) + 1))
    # no cosine is above the length of the part whose terms are in templates, over the whole length
    known = F.sum(F.when(F.col("idf").isNotNull(), F.col("weight") ** 2))
    sizes = terms.groupBy("notice_id").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("size"), F.sqrt(known).alias("known"))
    sizes = sizes.filter(F.col("known") >= (least - 1e-6) * F.col("size"))
    terms = terms.join(sizes.select("notice_id"), "notice_id", "left_semi")
    products = terms.join(F.broadcast(vectors), "term").groupBy("notice_id", "licence", "template").agg(F.sum(F.col("weight") * F.col("part")).alias("product"))
    likeness = products.join(sizes, "notice_id").select("notice_id", "licence", F.round(F.col("product") / F.col("size"), 6).alias("likeness"))
    best = likeness.filter(F.col("likeness") >= least).groupBy("notice_id").agg(F.min(F.struct((-F.col("likeness")).alias("minus"), "licence")).alias("best"))
    return best.select("notice_id", "best.licence", (-F.col("best.minus")).alias("likeness")).union(named)


def _is_licence_file() -> Column:
    return F.coalesce(F.regexp_extract("path", r"([^/]*)$", 1).rlike(_LICENCE_FILE), F.lit(False))


def scan_licences(spark: SparkSession, files: DataFrame, templates: DataFrame, least: float = LEAST_LIKENESS) -> DataFrame:
    """``path, licence, likeness, found_in`` for every row of ``files`` (path, text).

    ``found_in`` is ``notice`` for a licence named in the file itself, the folder whose licence file
    decides otherwise, and null where neither is found. Every line that mentions a licence is a notice,
    alone and with the lines around it; a licence file is one as a whole as well. A null path is in no folder, so only its own
    notices count. Rows with the same path share what is found in any of them.
    """
    parts = _notices(F.col("text"))
    notices = F.explode(F.when(_is_licence_file(), F.array_append(F.coalesce(parts, F.array().cast("array<string>")), F.col("text"))).otherwise(parts))
    # notices and paths are used several times below; their tables are small next to the texts
    stored = new_path(spark, "licence-notices")
    files.select("path", notices.alias("notice")).withColumn("notice_id", F.unhex(F.sha2("notice", 256))).write.parquet(f"{stored}/notices")
    files.select("path").write.parquet(f"{stored}/paths")
    folder = F.regexp_replace("path", r"/?[^/]*$", "").alias("folder")
    named = spark.read.parquet(f"{stored}/notices")
    named.select("path", "notice_id").join(notice_licences(named, templates, least), "notice_id").select(
        "path", folder, _is_licence_file().alias("is_licence"), "licence", "likeness"
    ).write.parquet(f"{stored}/found")
    found = spark.read.parquet(f"{stored}/found")
    placed = spark.read.parquet(f"{stored}/paths").select("path", folder)
    strongest = F.min(F.struct((-F.col("likeness")).alias("minus"), "licence")).alias("best")
    own = found.groupBy(F.col("path").alias("own_path")).agg(strongest).select("own_path", F.col("best").alias("own"))
    folders = found.filter("is_licence").groupBy(F.col("folder").alias("above")).agg(strongest)

    steps = F.split("folder", "/")
    ancestors = placed.select("folder").filter("folder IS NOT NULL").distinct().select(
        "folder", F.explode(F.concat(F.array(F.struct(F.lit(0).alias("depth"), F.lit("").alias("above"))), F.transform(
            F.sequence(F.lit(1), F.size(steps)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(steps, F.lit(1), n), "/").alias("above"))
        ))).alias("step")
    )
    nearest = ancestors.select("folder", "step.*").join(folders, "above").groupBy(F.col("folder").alias("below")).agg(
        F.max(F.struct("depth", "above", "best")).alias("nearest")
    )
    joined = placed.join(own, F.col("path").eqNullSafe(F.col("own_path")), "left").join(nearest, F.col("folder") == F.col("below"), "left")
    return joined.select(
        "path",
        F.coalesce("own.licence", "nearest.best.licence").alias("licence"),
        (-F.coalesce("own.minus", "nearest.best.minus")).alias("likeness"),
        F.when(F.col("own").isNotNull(), F.lit("notice")).otherwise(F.col("nearest.above")).alias("found_in"),
    )


def template_table(spark: SparkSession) -> DataFrame:
    """The usual notices and the whole texts of public licences as ``licence, text``."""
    return spark.createDataFrame(notice_templates() + licence_texts(), "licence string, text string")
