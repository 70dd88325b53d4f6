"""Licences of files, from their own notices or the nearest licensed directory above.

Every passage that may state a licence is compared with templates by the cosine
of TF-IDF vectors: one-line notices, the standard file headers and the full texts
in `license_texts`. Passages are whole sentences of a line, whole headers (also wrapped, in
comments or below other text) and whole licence files. Only words a passage has
are kept, so the vectors stay sparse and the comparison is a join on words. A
licence found in a licence file (LICENSE, COPYING, NOTICE ...) covers its
directory and all below, until a nearer one overrides it. Everything is
DataFrame operations.
"""

from __future__ import annotations

from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorflow.session import write_and_read

# Customary short notices by SPDX licence id.
NOTICES = {
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-2-Clause": "Released under the BSD 2-Clause License",
    "BSD-3-Clause": "Released under the BSD 3-Clause License",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "ISC": "Released under the ISC License",
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
GNU_HEADER = (
    "is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published "
    "by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
)
# The part of the standard file headers that names the licence; headers that are a full text are not repeated here.
HEADERS = {
    "AGPL-3.0": GNU_HEADER.format("Affero General", "3"),
    "Apache-2.0": (
        "under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the "
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
        "applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."
    ),
    "GPL-2.0": GNU_HEADER.format("General", "2"),
    "GPL-3.0": GNU_HEADER.format("General", "3"),
    "LGPL-2.0": GNU_HEADER.format("Library General", "2"),
    "LGPL-2.1": GNU_HEADER.format("Lesser General", "2.1"),
    "LGPL-3.0": GNU_HEADER.format("Lesser General", "3"),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ),
}
# How headers and short full texts begin, and about how many characters they have with comment marks.
OPENINGS = {
    "is free software you can redistribute": 320,
    "under the apache license": 520,
    "this source code form is subject to": 220,
    "permission is hereby granted free of charge to any person or organization": 1400,
    "permission is hereby granted free of charge": 1080,
    "permission to use copy modify": 740,
    "redistribution and use in source and binary forms": 1480,
    "this is free and unencumbered software": 1250,
}
HEADER = r"(?is)\b(?:" + "|".join(f"{o.replace(' ', '[^a-z0-9]++')}.{{0,{n}}}" for o, n in OPENINGS.items()) + ")"
# From a word that may begin a notice to the end of its sentence or line; "v. 2.0" does not end a sentence.
REST_OF_SENTENCE = r"[^\n]*?(?=[.!?](?:\s+[^0-9\s]|\s*$)|\n|$)"
PASSAGE = r"(?i)\b(?:this (?:work|program|software|source)|licen[cs]ed?|released|redistribution|copyright|permission)\b" + REST_OF_SENTENCE
# The same from where a sentence names its licence, so that a long beginning does not outweigh it.
CLAUSE = r"(?i)\b(?:(?:licen[cs]ed|released|distributed) under|subject to the terms of)\b" + REST_OF_SENTENCE
LICENSE_FILE = r"(?i)^(?:licen[cs]e|copying|notice|copyright)\b[^/]*$"


def _templates(spark: SparkSession) -> DataFrame:
    """(key, license, passage) of all notices, headers and full texts."""
    texts = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in package_files(__package__).joinpath("license_texts").iterdir()]
    rows = sorted([*NOTICES.items(), *HEADERS.items(), *texts])
    return spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "key long, license string, passage string")


def _name() -> Column:
    return F.regexp_extract("path", r"[^/]*$", 0)


def _words(passages: DataFrame) -> DataFrame:
    """(key, word, n): how often each passage has a word."""
    words = F.explode(F.split(F.lower("passage"), r"[^a-z0-9.]+|\.(?![0-9])")).alias("word")
    return passages.select("key", words).where("word != ''").groupBy("key", "word").agg(F.count("*").alias("n"))


def _stated(spark: SparkSession, files: DataFrame, least: float) -> DataFrame:
    """(path, license, score) of the files that state a licence themselves."""
    whole = F.when(_name().rlike(LICENSE_FILE), F.array("text")).otherwise(F.array().cast("array<string>"))
    parts = F.concat(*[F.regexp_extract_all("text", F.lit(p), 0) for p in (PASSAGE, CLAUSE, HEADER)], whole)
    passages = files.select("path", F.explode(F.array_distinct(parts)).alias("passage"))
    passages = write_and_read(passages, "license_passages")
    distinct = passages.select(F.xxhash64("passage").alias("key"), "passage").distinct()
    words = write_and_read(_words(distinct), "license_words")
    texts = _templates(spark)
    templates = write_and_read(_words(texts).join(texts.select("key", "license"), "key"), "license_templates")
    n = F.lit(distinct.count() + len(NOTICES))
    known = templates.select("word").distinct()
    frequency = words.groupBy("word").agg(F.count("*").alias("df")).join(known.withColumn("known", F.lit(True)), "word", "left")
    weight = (F.log("n") + 1) * (F.log((n + 1) / (F.coalesce("df", F.lit(0)) + 1)) + 1)
    of_passage = words.join(frequency, "word").select("key", "word", "known", weight.alias("weight"))
    length = of_passage.groupBy("key").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    of_template = templates.join(frequency.drop("known"), "word", "left").select(
        F.col("key").alias("template"), "license", "word", weight.alias("template_weight")
    )
    norm = of_template.groupBy("template").agg(F.sqrt(F.sum(F.pow("template_weight", F.lit(2)))).alias("template_length"))
    dots = (
        of_passage.where("known")
        .join(F.broadcast(of_template), "word")
        .groupBy("key", "template", "license")
        .agg(F.sum(F.col("weight") * F.col("template_weight")).alias("dot"))
    )
    scores = dots.join(length, "key").join(F.broadcast(norm), "template")
    best = (
        scores.withColumn("score", F.col("dot") / (F.col("length") * F.col("template_length")))
        .where(F.col("score") >= least)
        .groupBy("key")
        .agg(F.max(F.struct("score", "license")).alias("best"))
    )
    found = passages.withColumn("key", F.xxhash64("passage")).join(best, "key")
    return found.groupBy("path").agg(F.max("best").alias("best")).select("path", "best.license", "best.score")


def scan_licenses(files: DataFrame, least: float = 0.6) -> DataFrame:
    """path, license, score and license_dir of every file, from columns path and text.

    A file's own notice comes first: of several, the most similar, then the last
    by name. Else the nearest directory above with a licence file counts, and
    license_dir names it ('' is the root). Files with neither have nulls, as do
    files without text or path. Rows that repeat a path get the same answer.
    Other columns are ignored.
    """
    spark = files.sparkSession
    stated = write_and_read(_stated(spark, files.select("path", "text"), least), "stated_licenses")
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    licensed = (
        stated.where(_name().rlike(LICENSE_FILE))
        .groupBy(folder.alias("license_dir"))
        .agg(F.max(F.struct("score", "license")).alias("given"))
    )
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    folders = files.select(folder.alias("folder")).distinct()
    inherited = (
        folders.select("folder", F.explode(F.array_distinct(above)).alias("license_dir"))
        .join(licensed, "license_dir")
        .groupBy("folder")
        .agg(F.max(F.struct(F.length("license_dir").alias("depth"), "license_dir", "given")).alias("near"))
    )
    inherited = write_and_read(inherited, "inherited_licenses")
    own = files.select("path", folder.alias("folder")).join(stated, "path", "left")
    return own.join(inherited, "folder", "left").select(
        "path",
        F.coalesce("license", "near.given.license").alias("license"),
        F.coalesce("score", "near.given.score").alias("score"),
        F.when(F.col("license").isNull(), F.col("near.license_dir")).alias("license_dir"),
    )
