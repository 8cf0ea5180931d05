import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterhouse.llm.license_templates import build_standard_templates
from meterhouse.llm.licenses import LicenseScanConfig, align, scan_licenses
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

WORD_LISTS = st.lists(st.sampled_from("abc"), min_size=1, max_size=6)


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for i, source_word in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_word in enumerate(target):
            costs.append(
                min(
                    prev_costs[j] + (source_word != target_word),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


@settings(deadline=None, database=None)
@given(WORD_LISTS, WORD_LISTS)
def test_alignment_matches_brute_force(template, block):
    start, end, edits = align(template, block)
    candidates = (block[a:b] for b in range(len(block) + 1) for a in range(b + 1))
    min_distance = min(edit_distance(template, candidate) for candidate in candidates)
    assert len(edits) == edit_distance(template, block[start:end]) == min_distance


def detect_licenses(spark, texts, config=LicenseScanConfig()):
    return [
        row.licenses
        for row in sorted(
            scan_licenses(documents(spark, enumerate(texts)), config).collect()
        )
    ]


def test_identifies_each_template_at_any_offset(spark):
    cases = [
        (name, n, template)
        for name, template in build_standard_templates()
        for n in (0, 9, 250)
    ]
    texts = [
        f"{generate_text(n, n)} {template} {generate_text(-n, n)}"
        for _, n, template in cases
    ]
    assert detect_licenses(spark, texts) == [[name] for name, _, _ in cases]


def test_matches_wording_variants_and_rejects_false_positives(spark):
    cases = {
        "RELEASED UNDER THE\n# MIT licence!": ["MIT"],
        "Available under the GPLv3. All rights reserved.": [
            "GPL-3.0",
            "LicenseRef-All-Rights-Reserved",
        ],
        "Licensed under the Apache License, Version 1.1": [],
        "This is not licensed under the MIT License": [],
        "Licensed under CC BY-NC 2.5": [],
        "// SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0"],
        "# SPDX-License-Identifier: GPL-2.0 OR MIT": ["GPL-2.0"],
        "# SPDX-License-Identifier: ZPL-2.0": [],
        "My driving license expired, and all tables were reserved.": [],
    }
    assert detect_licenses(spark, cases) == list(cases.values())


def test_notices_report_offsets_and_diffs_and_edge_cases_have_no_notices(spark):
    grant = "under the GNU General Public License (GPL), version 3"
    text = f"é\U0001f600 {generate_text(1, 30_000)} {grant}. All rights reserved, all rights reserved"
    *edge_case_results, row = scan_licenses(
        documents(spark, [*EDGE_CASE_ROWS, (1, text)])
    ).collect()
    assert [result[:4] for result in edge_case_results] == [
        (doc_id, None, [], 0) for doc_id, *_ in EDGE_CASE_ROWS
    ]
    assert (row.license, row.n_notices) == ("GPL-3.0", 3)
    first_notice = row.notices[0]
    assert text[first_notice.start : first_notice.end] == grant
    assert (first_notice.differences, first_notice.similarity) == ([">gpl"], 7 / 8)


def test_custom_templates_require_matching_cue(spark):
    templates = [("House", "for use inside this house and its garden")]
    with pytest.raises(ValueError):
        detect_licenses(spark, [], LicenseScanConfig(templates))
    texts = ["For use inside this house and the garden.", "a house"]
    assert detect_licenses(
        spark, texts, LicenseScanConfig(templates, cues="house")
    ) == [["House"], []]
