"""Notices that share their line with other text, or run over several paragraphs."""

from rollcall.llm import license_scan


def test_notices_within_a_text(spark):
    bsd = next(t for name, t in license_scan.NOTICES if name == "BSD-3-Clause" and len(t) > 100)
    rows = [(1, "Copyright 2020 by the authors. Released under the MIT License. All other rights are reserved."),
            (2, "Some prose " * 50 + "This work is licensed under the GNU General Public License, version 3. More of it."),
            (3, "Copyright the authors.\n" + bsd.replace(": 1.", ":\n\n1.").replace(". 2.", ".\n\n2.") + "\nThe end of the file."),
            (4, "The terms of the license of this software are not known to the public.")]
    got = license_scan.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license, r.n_found) for r in got} == {(1, "MIT", 1), (2, "GPL-3.0-only", 1), (3, "BSD-3-Clause", 1)}


def test_related_licences_are_told_apart(spark):
    texts = {
        "This work is licensed under the GNU Lesser General Public License, version 3.": {"LGPL-3.0-only"},
        "This work is licensed under the GNU Affero General Public License, version 3.": {"AGPL-3.0-only"},
        "This work is licensed under the GNU General Public License, version 1.": set(),
        "This work is licensed under a Creative Commons Attribution 3.0 International License.": set(),
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.":
            {"CC-BY-NC-SA-4.0"},
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": {"CC-BY-ND-4.0"},
        "Licensed under the BSD 2-Clause License.": {"BSD-2-Clause"},
    }
    for form in ("{}", "Some words before it. {} And some behind it, on the same line."):
        rows = [(i, form.format(text)) for i, text in enumerate(texts)]
        found = license_scan.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        got = {i: {r.license for r in found if r.doc_id == i} for i in range(len(rows))}
        assert got == dict(enumerate(texts.values())), form


def test_every_wording_is_found_and_odd_rows_are_not(spark):
    rows = [(i, text) for i, (_, text) in enumerate(license_scan.NOTICES)] + [(None, None), (-1, ""), (-2, "x " * 200_000)]
    got = license_scan.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for i, (name, _) in enumerate(license_scan.NOTICES):
        assert name in {r.license for r in got if r.doc_id == i}
    assert all(r.doc_id is not None and r.doc_id >= 0 for r in got)
