"""Recognise licence texts and notices by the digest of their canonical form."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from writerscope.llm.texts import keyed_texts, read_table

#: Texts and notices that identify a licence, by its SPDX name where it has one.
KNOWN_LICENSES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("all-rights-reserved", "All rights reserved."),
]

#: Full texts, in files named for their licence.
TEXTS = Path(__file__).with_name("license_texts")

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
#: The first paragraph of the GNU file headers: what is free, its licence and version.
GNU_HEADER = """This {} is free software; you can redistribute it and/or modify it under the terms of the {} as published
by the Free Software Foundation; either version {} of the License, or (at your option) any later version."""
GNU_LICENSES = [("GPL-2.0", "GNU General Public License", "2"), ("GPL-3.0", "GNU General Public License", "3"),
                ("LGPL-2.1", "GNU Lesser General Public License", "2.1"), ("LGPL-3.0", "GNU Lesser General Public License", "3"),
                ("AGPL-3.0", "GNU Affero General Public License", "3")]
#: The terms of a licence end here; what follows tells how to apply it and is often left out.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

#: Spellings that count as the same.
SPELLINGS = [("licence", "license"), ("sub license", "sublicense"), ("non infringement", "noninfringement"),
             ("creative commons", "cc"), ("v 2 0", "version 2 0"), ("v 3", "version 3")]

#: Copyright notices, as against lines of a licence that begin with the word.
NOTICE = r"^((copyright |c )+[0-9]{4}\b|(copyright )+c )"
#: Lines above a licence that aren't part of it: its title, holders without a year, and reserved rights.
HEADING = (r"^((the )?(mit|isc|((new|simplified) )?bsd( [23] clause)?) license( mit| isc)?|all rights reserved"
           r"|copyright (?!(holders?|notices?|owners?|licenses?|laws?|and|or)\b).*)$")


def known_licenses() -> list[tuple[str, str]]:
    """Licence names and texts: short notices, file headers, and full texts with and without their appendix."""
    known = KNOWN_LICENSES + [("Apache-2.0", APACHE_HEADER)]
    for name, title, version in GNU_LICENSES:
        known += [(name, GNU_HEADER.format(kind, title, version)) for kind in ("program", "library", "file", "software")]
    for path in sorted(TEXTS.glob("*.txt")):
        text = path.read_text("utf-8")
        known.append((path.stem, text))
        if END_OF_TERMS in text:
            terms = text[:text.index(END_OF_TERMS)]
            known += [(path.stem, terms), (path.stem, terms + END_OF_TERMS)]
    return known


def canonical_lines(text: Column) -> Column:
    """The lines of a text without case, punctuation, spacing and copyright notices, in one spelling."""
    words = F.regexp_replace(F.replace(F.lower(text), F.lit("©"), F.lit("copyright c ")), r"[^\p{L}\p{N}\n]+", " ")
    for old, new in SPELLINGS:
        words = F.replace(words, F.lit(old), F.lit(new))
    return F.filter(F.transform(F.split(words, "\n"), lambda line: F.trim(line)), lambda line: ~line.rlike(NOTICE))


def _whole(lines: Column) -> Column:
    """A text as one line, without the title and holders above it; where its lines break doesn't matter."""
    filled = F.filter(lines, lambda line: line != "")
    start = F.array_position(F.transform(filled, lambda line: line.rlike(HEADING)), False).cast("int")
    return F.array_join(F.slice(filled, F.greatest(start, F.lit(1)), F.size(filled)), " ")


def _paragraphs(lines: Column) -> Column:
    """Runs of two lines or more between empty ones, each as one line; comment signs are gone already."""
    runs = F.split(F.array_join(lines, "\n"), "\n\n+")
    return F.transform(F.filter(runs, lambda run: F.contains(run, F.lit("\n"))),
                       lambda run: F.trim(F.translate(run, "\n", " ")))


def _digest(words: Column) -> Column:
    return F.when(words != "", F.sha2(words, 256))


def license_matches(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id``, ``license`` and ``whole_text`` of every text in ``docs`` that is a known licence.

    The whole document and each of its paragraphs and lines count as texts; a
    document of one line is a whole text.  ``known`` holds ``license`` and
    ``text``; several texts may name one licence.  NULL and blank texts match
    nothing, and repeated rows count once.
    """
    digests = known.select("license", _digest(_whole(canonical_lines(F.col("text")))).alias("digest")).where(
        "digest IS NOT NULL").distinct()
    lines = keyed_texts(docs).select("doc_id", canonical_lines(F.col("text")).alias("lines"))
    texts = lines.select("doc_id", F.posexplode(F.concat(
        F.array(_whole(F.col("lines"))), "lines", _paragraphs(F.col("lines")))).alias("place", "words"))
    return (texts.select("doc_id", (F.col("place") == 0).alias("whole_text"), _digest(F.col("words")).alias("digest"))
            .join(F.broadcast(digests), "digest").select("doc_id", "license", "whole_text").distinct())


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the licences it names and whether it is nothing but a licence.

    A document that is a licence names only that one, whatever notices stand in it.
    """
    docs = read_table(spark, data_dir, "documents")
    known = spark.createDataFrame(known_licenses(), "license string, text string")
    names = lambda whole: F.sort_array(F.collect_set(F.when(F.col("whole_text") == whole, F.col("license"))))
    found = license_matches(docs, known).groupBy("doc_id").agg(
        names(True).alias("itself"), names(False).alias("named"), F.max("whole_text").alias("whole_text"))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.when(F.col("whole_text"), F.col("itself")).otherwise(
            F.coalesce("named", F.array().cast("array<string>"))).alias("licenses"),
        F.coalesce("whole_text", F.lit(False)).alias("whole_text"))
