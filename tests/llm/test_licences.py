"""Tests for detecting variants of licence texts and notices. Copyright holders are fictional."""

import re
import textwrap

from hirelake.llm import queries
from hirelake.llm.corpus import read_corpus
from hirelake.llm.licence_texts import LICENCE_TEXTS, read_licence_file
from hirelake.llm.licences import scan_licences
from tests.llm.corpora import (
    make_edge_case_documents,
    collect_by_doc_id,
    make_corpus,
    prose,
)
from tests.support import to_multiset, make_df

SAMPLE_NOTICES = {
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
}


def test_matches_full_licence_texts_regardless_of_formatting(spark):
    mit = LICENCE_TEXTS["MIT"]
    bsd = LICENCE_TEXTS["BSD-3-Clause"]
    bsd_variant = (
        bsd.replace("HOLDER", "OWNER").replace("1.", "(a)").replace("2.", " *")
    )
    cases = {
        f"The MIT Licence\n\nCopyright (c) 2020 Ann Example\n{mit.upper()}": "MIT",
        textwrap.indent(textwrap.fill(mit.replace(" and ", " & "), 31), "// "): "MIT",
        f"© Example Ltd\nAll rights reserved.\n{bsd_variant}".replace(
            "\n", "\r\n"
        ): "BSD-3-Clause",
        mit.replace("free of charge", "for a fee"): None,
        mit + "You may not use it on Sundays.": None,
    } | {text: licence for licence, text in LICENCE_TEXTS.items()}
    result = scan_licences(make_corpus(spark, cases))
    expected = [
        (i, [name] if name else [], bool(name)) for i, name in enumerate(cases.values())
    ]
    assert to_multiset(result, "doc_id", "licences", "is_licence_text") == to_multiset(
        expected
    )


def test_detects_embedded_notices_and_selects_most_restrictive(spark):
    text = f"{prose(0, 30)}\n{LICENCE_TEXTS['MPL-2.0']}\n{prose(1, 30)}\n# SPDX-License-Identifier: MIT"
    result = collect_by_doc_id(
        scan_licences(
            make_corpus(spark, [text, "It is not released under the MIT License."])
        )
    )
    assert result[0][1:] == ("MPL-2.0", "copyleft", ["MIT", "MPL-2.0"], False)
    assert result[1][1:] == (None, None, [], False)


def test_detects_long_licence_files(spark):
    spdx_ids = "Apache-2.0 CC-BY-4.0 CC-BY-SA-4.0 CC0-1.0 GPL-2.0 GPL-3.0 LGPL-3.0 MPL-2.0 Unlicense"
    apache = read_licence_file("Apache-2.0")
    cases = {read_licence_file(name): name for name in spdx_ids.split()} | {
        apache.split("APPENDIX")[0]: "Apache-2.0",
        apache.replace(
            "[yyyy] [name of copyright owner]", "2020 Ann Example"
        ): "Apache-2.0",
        read_licence_file("GPL-3.0").replace(
            "You may convey", "You may not convey"
        ): None,
    }
    result = scan_licences(make_corpus(spark, cases))
    expected = [
        (i, [name] if name else [], bool(name)) for i, name in enumerate(cases.values())
    ]
    assert to_multiset(result, "doc_id", "licences", "is_licence_text") == to_multiset(
        expected
    )


def test_detects_apache_header_followed_by_other_text(spark):
    header = textwrap.indent(
        f"Copyright 2020 Ann Example{LICENCE_TEXTS['Apache-2.0']}", "# "
    )
    (result,) = scan_licences(make_corpus(spark, [header + prose(0, 30)])).collect()
    assert result[1:] == ("Apache-2.0", "permissive", ["Apache-2.0"], False)


def test_custom_catalogue_replaces_default(spark):
    entries = [("Own", "house rules", "Share, whilst it lasts"), ("Blank", None, None)]
    catalogue = make_df(spark, "licence string, terms string, text string", entries)
    result = scan_licences(
        make_corpus(spark, ["share while\nit lasts!", LICENCE_TEXTS["ISC"], ""]),
        catalogue,
    )
    assert to_multiset(result, "doc_id", "licence") == to_multiset(
        [(0, "Own"), (1, None), (2, None)]
    )


def test_detects_all_verbatim_notices_in_sample_data(spark, data_dir):
    result = collect_by_doc_id(queries.document_licences(spark, data_dir))
    for row in read_corpus(spark, data_dir).collect():
        expected = {
            SAMPLE_NOTICES[line]
            for line in row.text.split("\n")
            if line in SAMPLE_NOTICES
        }
        assert expected <= set(result[row.doc_id].licences)
        assert (
            re.search("(?i)licens|rights", row.text) or not result[row.doc_id].licence
        )
    assert {row.licence for row in result.values()} == {None, *SAMPLE_NOTICES.values()}


def test_edge_case_and_empty_inputs_have_no_licences(spark):
    docs = make_edge_case_documents(spark)
    assert to_multiset(scan_licences(docs), "doc_id", "licence") == to_multiset(
        docs, "doc_id", "null"
    )
    assert scan_licences(make_corpus(spark, [])).collect() == []
