import pytest

from chargehouse.llm.license_expressions import evaluate_expression
from chargehouse.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
)


@pytest.mark.parametrize(
    "expression, licenses, freedom",
    [
        ("mit", {"mit"}, 1.0),
        ("mitre", {"mitre"}, 0.5),
        ("gpl-2.0+ or mit.", {"gpl-2.0+", "mit"}, 1.0),
        ("mit or gpl-3.0 and agpl-3.0", {"mit", "gpl-3.0", "agpl-3.0"}, 1.0),
        ("(mit or gpl-3.0) and agpl-3.0 */", {"mit", "gpl-3.0", "agpl-3.0"}, 0.3),
        ("mit and gpl-2.0 with classpath-exception-2.0", {"mit", "gpl-2.0"}, 0.55),
        ("cc-by-nc-4.0\nor mit", {"cc-by-nc-4.0"}, 0.2),
        ("mit) applies", {"mit"}, 1.0),
        pytest.param("(" * 5000 + "isc" + ")" * 5000, {"isc"}, 1.0, id="deep"),
    ],
)
def test_evaluates_valid_expressions(expression, licenses, freedom):
    result = evaluate_expression(expression)
    assert (result.licenses, result.freedom) == (licenses, pytest.approx(freedom))


@pytest.mark.parametrize(
    "expression",
    ["", "or mit", "mit and", "(mit", "()", "(mit or isc) with x", "a with b with c"],
)
def test_malformed_expressions_return_none(expression):
    assert evaluate_expression(expression) is None


def test_scan_assigns_labels_and_scores(spark):
    # Synthetic license notices.
    cases = {
        "Released under the MIT License.": (["mit"], 1.0),
        "MIT license. ALL rights\nreserved": (["mit", "reserved"], 0.0),
        "Licensed under CC BY-NC 4.0": (["cc-by", "cc-by-nc"], 0.2),
        "GNU Lesser General Public License": (["gpl", "lgpl"], 0.6),
        "acc by, cc bye, all rights": ([], 0.5),
        "é // SPDX-License-Identifier: (CC-BY-4.0 OR MIT)": (
            ["cc-by", "cc-by-4.0", "mit"],
            1.0,
        ),
        "SPDX-License-Identifier: MIT AND": (["malformed-tag"], 0.5),
        f"{generate_text(1, 200_000)} cc by": (["cc-by"], 0.9),
        **{text: ([], 0.5) for text in EDGE_CASE_TEXTS},
    }
    rows = collect_sorted_by_id(scan_licenses(make_documents_df(spark, list(cases))))
    assert [(row.labels, row.score) for row in rows] == list(cases.values())


def test_scan_reports_word_index_and_char_offsets_for_each_notice(spark):
    text = "Größe 🙂: CC-by cc by; all_rights_reserved"
    row = collect_sorted_by_id(
        scan_licenses(make_documents_df(spark, ["zwölf cc", text]).coalesce(1))
    )[1]
    matches = [(notice.word, text[notice.start : notice.end]) for notice in row.notices]
    assert (row.n_words, matches) == (
        9,
        [(2, "CC-by"), (4, "cc by"), (6, "all_rights_reserved")],
    )
