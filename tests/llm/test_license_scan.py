import math
import re

from pyspark.sql import functions as F

from strata.llm.license_scan import PHRASES, TELLING, TEMPLATES, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(text, threshold=0.8):
    own = words(text)
    starts, base = [], set()
    for label, phrase in PHRASES:
        wanted = phrase.split()
        for i in range(len(own)):
            if own[i:i + len(wanted)] == wanted:
                starts.append(i)
                base.add(label)
    labels, best = set(base), 1.0 if base else 0.0
    for label, template in TEMPLATES:
        wanted, width = set(words(template)), math.ceil(1.25 * len(words(template)))
        for i in range(len(own)):
            shared = wanted & set(own[i:i + width])
            share = len(shared) / len(wanted)
            if share >= threshold and wanted & set(TELLING.split()) <= shared:
                labels.add(label)
                best = max(best, share)
    return (len(own), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), best)


def test_against_brute_force(spark):
    texts = [
        None, "", "!!!", "All rights", "reserved", "ALL  rights-reserved. all rights reserved",
        "Some words\nLicensed under the Apache License, Version 2.0.\nmore",
        "Licensed, under Apache: version 2 license", "é licence CC BY-NC 4.0 Licensed under",
        "This work is licensed under the GNU General Public License, version 3.",
        "under the MIT\nLicense Released", "Released under the MIT License " + "filler " * 3000,
        "cc\nby", "cc", "by the way",
    ]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    found = {r[0]: tuple(r)[1:] for r in scan_licenses(rows).collect()}
    assert found == {i: brute_force(t) for i, t in enumerate(texts)}


def test_notices_wrapped_over_lines(spark):
    texts = [
        ("bsd", "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that"),
        ("mpl-2.0", " * This Source Code Form is subject to the terms of the Mozilla Public\r\n * License, v. 2.0. If a copy"),
    ]
    rows = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    assert {r["doc_id"]: r["labels"] for r in scan_licenses(rows).collect()} == {i: label for i, (label, _) in enumerate(texts)}


def test_similar_notices_are_told_apart(spark):
    texts = [
        ("cc-by,cc-by-nc", "Licensed under CC BY-NC 4.0."),
        ("cc-by,cc-by-sa", "Licensed under CC BY-SA 4.0."),
        ("gpl", "under the terms of the GNU General Public License"),
        ("gpl,lgpl", "under the terms of the GNU Lesser General Public License"),
        ("", "It was released under the new driving license"),
        ("", "The film was released in May under the old title. MIT " + "gave more " * 20 + "than a license"),
        ("", "subject to the terms of the Eclipse Public License, v. 2.0"),
        ("mit", "Distributed under the MIT License"),
    ]
    rows = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    assert {r["doc_id"]: r["labels"] for r in scan_licenses(rows).collect()} == {i: label for i, (label, _) in enumerate(texts)}


def test_empty_table_and_repeated_rows(spark):
    rows = spark.createDataFrame([(1, "cc by"), (1, "cc by"), (None, "x")], "doc_id long, text string")
    assert scan_licenses(rows).filter(F.col("n_base") == 1).count() == 2
    assert scan_licenses(rows.limit(0)).count() == 0
