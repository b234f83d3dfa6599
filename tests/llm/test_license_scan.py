"""Licence lookup on small invented texts."""

from __future__ import annotations

from dockwise.llm import license_scan

MIT = license_scan.KNOWN_LICENSES[0][1]
TEXTS = {
    1: (MIT, "MIT", "MIT"),
    2: ("Copyright (c) 2020 Some Body\nAll rights reserved.\n\n" + MIT.upper().replace(",", " ,"), "MIT", "MIT"),
    3: ("Some words.\nlicenced under the APACHE licence version 2.0\nMore words.", "Apache-2.0", None),
    4: ("Licensed under CC BY-NC 4.0.\nReleased under the MIT License.", "CC-BY-NC-4.0,MIT", None),
    5: ("A tale about the MIT License.", "", None),
    6: ("# Read me\n\n" + MIT.split("\n\n")[0] + "\n\nand no more", "", None),
    7: (None, "", None), 8: ("", "", None), 9: ("word " * 100000, "", None),
    10: ("Licensed under the Creative Terms", "Own", "Own"),
}


def test_known_texts_and_notices(spark):
    docs = spark.createDataFrame([(i, t[0], "x") for i, t in TEXTS.items()] + [(4, TEXTS[4][0], "y"), (None, MIT, "z")],
                                 "doc_id long, text string, license string")
    own = spark.createDataFrame([*license_scan.KNOWN_LICENSES, ("Own", "licensed under the creative terms")],
                                "license string, text string")
    rows = license_scan.license_report(docs, own).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        want = TEXTS[r.doc_id or 1]
        assert (r.licenses, r.whole_license) == want[1:], r
        assert r.n_licenses == len([x for x in want[1].split(",") if x])
    assert license_scan.license_report(docs.limit(0)).count() == 0


def test_full_texts_with_titles_and_inside_longer_texts(spark):
    full = dict(license_scan.full_texts()[::-1])
    bulleted = full["BSD-3-Clause"].replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ")
    texts = [("MIT License\n\nCopyright (c) 2020 Some Body\n\n" + MIT, "MIT", "MIT"),
             ("# Read me\n\nSome words.\n\nThe MIT License (MIT)\n\n" + MIT + "\n\nMore words.", "MIT", None),
             ("BSD 3-Clause License\n\n" + bulleted, "BSD-3-Clause", "BSD-3-Clause"),
             (MIT.replace("\n\n", "\n\nNot so.\n\n"), "", None)]
    texts += [(text, name, name) for name, text in full.items()]
    texts += [(f"Before.\n\n{text}\n\nAfter.", name, None) for name, text in full.items()]
    docs = spark.createDataFrame([(i, t[0]) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = {r.doc_id: (r.licenses, r.whole_license) for r in license_scan.license_report(docs).collect()}
    assert rows == {i: t[1:] for i, t in enumerate(texts)}
