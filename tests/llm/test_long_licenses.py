"""Long licences and usual headings are recognised from whole texts."""

from valuescope.llm import license_scan, license_texts

NAMES = ["Apache-2.0", "GPL-3.0-only", "MPL-2.0", "CC-BY-SA-4.0", "LGPL-2.1-only"]


def test_whole_licenses_are_found(spark):
    texts = dict(reversed(license_texts.long_texts()))
    rows = [(name, texts[name].replace("\n", "\r\n    ")) for name in NAMES]
    rows += [("Apache-2.0", texts["Apache-2.0"].split("APPENDIX")[0]),
             ("MIT", "The MIT License (MIT)\n\nCopyright © 2020 A. Nyone\n" + license_texts.MIT_GRANT + license_texts.DISCLAIMER_MIT)]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    found = license_scan.scan_licenses(docs, license_scan.known_licenses(spark)).collect()
    assert len(found) == len(rows) and [r.doc_id for r in found if r.license_id != r.doc_id] == []
