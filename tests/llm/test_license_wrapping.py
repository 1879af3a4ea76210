"""A licence is recognised wherever its lines break."""

import textwrap

from valuescope.llm import license_scan, license_texts


def test_known_licenses_are_found_at_any_width(spark):
    rows = [(name, "\n\n".join(textwrap.fill(part, width) for part in text.split("\n\n")))
            for name, text in license_texts.TEXTS for width in (*range(40, 100, 3), 10_000)]
    docs = spark.createDataFrame([(name, "Copyright (c) 2020 A. Nyone\n\n" + text) for name, text in rows],
                                 "doc_id string, text string")
    found = license_scan.scan_licenses(docs, license_scan.known_licenses(spark)).collect()
    assert len(found) == len(rows) and all(r.license_id == r.doc_id for r in found)


def test_licenses_are_found_as_people_write_them(spark):
    mit = next(text for name, text in license_texts.TEXTS if name == "MIT").strip()
    bsd = next(text for name, text in license_texts.TEXTS if name == "BSD-3-Clause").strip()
    # The holders are made up for the test.
    statements = ["Copyright Example Foundation and other contributors", "Copyright Jane Doe 2020", "Copyright The Example Group",
                  "Copyright (c) 2010-2020 Jane Doe,\nJohn Smith and other contributors", "© Jane Doe",
                  "Copyright (c) 2020 Jane Doe\nCopyright (c) 2021 John Smith. All rights reserved."]
    rows = [("MIT", f"{statement}{gap}{mit}") for statement in statements for gap in ("\n", "\n\n")]
    for mark in ("*", "-", "•", "{n})", "({n})"):
        text = bsd
        for n in (1, 2, 3):
            text = text.replace(f"\n{n}. ", f"\n{mark.format(n=n)} ")
        rows += [("BSD-3-Clause", f"Copyright 2020, Jane Doe\nAll rights reserved.\n\n{text}")]
    rows += [("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."), (None, "Copyright 2020 Jane Doe"),
             (None, "This work is licensed under the GNU General Public License, version 2."), (None, mit[:-20])]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id int, text string")
    found = {r.doc_id: r.license_id for r in license_scan.scan_licenses(docs, license_scan.known_licenses(spark)).collect()}
    assert [(i, found[i]) for i in range(len(rows))] == [(i, name) for i, (name, _) in enumerate(rows)]
