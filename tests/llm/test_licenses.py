"""Test license notice detection at any offset against brute-force template matching."""

import re
from random import Random

import pytest

from cardsignal.llm import jobs, licenses
from cardsignal.llm.license_templates import TEMPLATES, Template
from cardsignal.llm.licenses import scan_licenses

NOTICE_LICENSE_IDS = "MIT ISC Apache-2.0 BSD-2-Clause BSD-3-Clause GPL-2.0 GPL-3.0 LGPL-2.1 LGPL-3.0 AGPL-3.0"
ORIGINAL_ISC = """Permission to use, copy, modify, and distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL
WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION
OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""


def words_of(text):
    return re.findall(r"[^\W_]+", text.lower())


def shingles(text):
    words = words_of(text)
    return list(zip(words, words[1:], words[2:], strict=False))


def by_brute_force(text):
    """Match every template at every offset. Assumes at most one notice per license family."""
    doc_shingles, matches = shingles(text), []
    for template in TEMPLATES:
        target, width = (
            set(shingles(template.text)),
            len(shingles(template.text)) + template.gap,
        )
        windows = (
            doc_shingles[i : i + width]
            for i, s in enumerate(doc_shingles)
            if s in target
        )
        overlap = max(
            (len(target.intersection(window)) for window in windows), default=0
        )
        if overlap / len(target) >= 0.85:
            matches.append((template, 2 * overlap - len(target)))
    if clause_licenses := {
        template.license for template, _ in matches if template.names_others
    }:
        return sorted(clause_licenses)
    best = {t.family: score for t, score in sorted(matches, key=lambda match: match[1])}
    return sorted(
        {t.license for t, score in matches if not t.family or score == best[t.family]}
    )


def notice_of(license):
    return max((t.text for t in TEMPLATES if t.license == license), key=len)


def get_shortest_notice(license):
    notices = (
        t.text for t in TEMPLATES if t.license == license and len(t.text.split()) > 15
    )
    return min(notices, key=len)


def detect_notices(documents, texts):
    """Return the license and words of every notice detected in each text."""
    rows = scan_licenses(documents(texts)).orderBy("doc_id").collect()
    return [
        [
            (notice.license, words_of(text)[notice.start : notice.stop])
            for notice in row.notices
        ]
        for text, row in zip(texts, rows, strict=True)
    ]


def expected_notice_matches(license, text):
    """Return the expected ``detect_notices`` output. The unversioned AGPL name also matches."""
    agpl_name = "gnu affero general public license"
    name_matches = [(license, agpl_name.split())] * " ".join(words_of(text)).count(
        agpl_name
    )
    return [(license, words_of(text)), *name_matches]


def random_filler_text(rng, num_words):
    return " ".join(f"w{rng.randrange(10_000)}" for _ in range(num_words))


def test_detects_every_template_at_any_offset_and_with_one_word_changed(documents):
    rng, texts = Random(0), []
    for template in TEMPLATES:
        for pad in range(5):
            words = template.text.split()
            if pad % 2:
                words[rng.randrange(len(words))] = "changed"
            texts.append(
                " ".join(
                    [
                        random_filler_text(rng, 5 * pad),
                        *words,
                        random_filler_text(rng, 3 * pad),
                    ]
                )
            )
    actual = dict(
        scan_licenses(documents(texts)).select("doc_id", "licenses").collect()
    )
    assert [actual[doc_id] for doc_id in range(len(texts))] == list(
        map(by_brute_force, texts)
    )
    assert all(actual[5 * i] == [t.license] for i, t in enumerate(TEMPLATES))


def test_classifies_each_notice_by_its_own_span(documents):
    rng = Random(0)
    bsd_prefix = get_shortest_notice("BSD-2-Clause")
    cases = {
        ("GNU General Public License, version 3", "Apache License, Version 2.0"): [
            "GPL-3.0",
            "Apache-2.0",
        ],
        (notice_of("GPL-2.0"), notice_of("LGPL-3.0")): ["GPL-2.0", "LGPL-3.0"],
        (bsd_prefix, get_shortest_notice("BSD-3-Clause").removeprefix(bsd_prefix)): [
            "BSD-3-Clause"
        ],
        (notice_of("MIT"),) * 300: ["MIT"] * 300,
    }
    texts = [f" {random_filler_text(rng, 66)} ".join(parts) for parts in cases]
    rows = scan_licenses(documents(texts)).orderBy("doc_id").collect()
    assert [[notice.license for notice in row.notices] for row in rows] == list(
        cases.values()
    )
    assert [row.licenses for row in rows] == [
        sorted(set(names)) for names in cases.values()
    ]
    for text, parts, row in zip(texts[:2], cases, rows, strict=False):
        spans = [words_of(text)[notice.start : notice.stop] for notice in row.notices]
        assert spans == list(map(words_of, parts))


def test_detects_full_notice_span_with_one_word_deleted_or_inserted(documents):
    # Except for the original ISC license, these notices are modified for the test.
    cases = [
        ("ISC", ORIGINAL_ISC),
        ("ISC", ORIGINAL_ISC.replace("this software", "this fine software")),
        (
            "ISC",
            get_shortest_notice("ISC").replace("this software", "this fine software"),
        ),
        ("GPL-3.0", notice_of("GPL-2.0").replace("version 2", "version 3")),
    ]
    for license in NOTICE_LICENSE_IDS.split():
        words = notice_of(license).split()
        cases.append((license, " ".join(words[:8] + words[9:])))
        cases.append((license, " ".join([*words[:8], "also", *words[8:]])))
    actual = detect_notices(documents, [text for _, text in cases])
    assert actual == [expected_notice_matches(license, text) for license, text in cases]


def test_detects_adjacent_notices_separately(documents):
    pairs = [
        (first, second)
        for first in NOTICE_LICENSE_IDS.split()
        for second in NOTICE_LICENSE_IDS.split()
    ]
    actual = detect_notices(
        documents, [" Copyright 2020 ".join(map(notice_of, pair)) for pair in pairs]
    )
    assert actual == [
        expected_notice_matches(a, notice_of(a))
        + expected_notice_matches(b, notice_of(b))
        for a, b in pairs
    ]


def test_grant_clause_takes_precedence_over_rest_of_notice(documents):
    # These notices are modified for the test.
    lgpl3_notice = notice_of("GPL-3.0").replace("GNU General", "GNU Lesser General", 1)
    holder_clause = (
        "Neither the name of the copyright holder nor the names of its contributors may"
    )
    bsd3_notice = notice_of("BSD-3-Clause").replace(
        holder_clause, "The name of the author may not"
    )
    lgpl2_notice = notice_of("GPL-2.0").replace("GNU General", "GNU Lesser General", 1)
    cases = {
        "LGPL-3.0": lgpl3_notice,
        "LGPL-2.0": lgpl2_notice,
        "BSD-3-Clause": bsd3_notice,
    }
    actual = detect_notices(documents, list(cases.values()))
    assert actual == [
        expected_notice_matches(license, text) for license, text in cases.items()
    ]


def test_handles_spdx_expressions_single_version_notices_and_mentions(documents):
    or_later = (
        ", either version 2 of the License, or (at your option) any later version"
    )
    clauses = {
        template.license: template.text
        for template in TEMPLATES
        if template.names_others
    }
    cases = {
        "SPDX-License-Identifier: MIT OR GPL-3.0": (["GPL-3.0", "MIT"], "copyleft", []),
        "// SPDX-License-Identifier: Apache-2.0 OR MIT": (
            ["Apache-2.0", "MIT"],
            "permissive",
            [],
        ),
        "License: (GPL-2.0-only WITH Linux-syscall-note) AND ISC\nor MIT": (
            ["GPL-2.0", "ISC"],
            "copyleft",
            [],
        ),
        "Name: tool\nLicense: MIT.": (["MIT"], "permissive", []),
        "She studied at MIT or ISC. License: none": ([], None, []),
        notice_of("GPL-2.0").replace(or_later, "; version 2"): (
            ["GPL-2.0"],
            "copyleft",
            [],
        ),
        f"13. {clauses['GPL-3.0']}": (["GPL-3.0"], "copyleft", ["AGPL-3.0"]),
        f"1.12. {clauses['MPL-2.0']}": (
            ["MPL-2.0"],
            "copyleft",
            ["AGPL-3.0", "GPL-2.0"],
        ),
    }
    rows = scan_licenses(documents(list(cases))).orderBy("doc_id").collect()
    assert [(row.licenses, row.terms, row.mentioned) for row in rows] == list(
        cases.values()
    )
    assert rows[3].notices == [(3, 4, "MIT", 1.0)]


def test_duplicate_notices_are_verified_once(documents, monkeypatch):
    original_verify = licenses._verify
    candidate_counts = []

    def verify_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(licenses, "_verify", verify_spy)
    texts = [
        f"{random_filler_text(Random(offset), offset)} {notice_of('GPL-3.0')}"
        for offset in range(300)
    ]
    rows = (
        scan_licenses(documents(texts))
        .selectExpr("doc_id", "inline(notices)")
        .collect()
    )
    assert sorted((row.start, row.license) for row in rows) == [
        (n, "GPL-3.0") for n in range(300)
    ]
    assert candidate_counts == [1]


def test_handles_edge_case_rows(table):
    two_notices = "ALL RIGHTS\nRESERVED. Released under the MIT License!"
    rows = [
        (1, None, "x"),
        (2, "", "x"),
        (3, "a license to print money", "x"),
        (4, "word " * 100_000 + "CC BY-NC-SA 4.0", "x"),
        (None, two_notices, "x"),
        (None, two_notices, "x"),
    ]
    result = scan_licenses(table(rows, "doc_id long, text string, serial string"))
    notices = [(0, 3, "All-Rights-Reserved", 1.0), (5, 8, "MIT", 1.0)]
    cc_license = "CC-BY-NC-SA-4.0"
    assert list(map(tuple, result.orderBy("doc_id").collect())) == [
        *[(None, ["All-Rights-Reserved", "MIT"], "permissive", 1.0, notices, [])] * 2,
        *[(doc_id, [], None, None, [], []) for doc_id in (1, 2, 3)],
        (4, [cc_license], "restricted", 1.0, [(100_000, 100_006, cc_license, 1.0)], []),
    ]


def test_empty_input_returns_no_rows(documents):
    assert scan_licenses(documents([])).count() == 0


def test_lsh_bands_bound_false_negative_rate_for_any_template_length():
    for length in range(1, 500):
        similarity = licenses.min_jaccard_similarity(length, 0.85)
        rows_per_band = licenses.band_rows(similarity)
        assert (1 - similarity**rows_per_band) ** (
            licenses.NUM_HASHES // rows_per_band
        ) <= 1e-6


def test_rejects_template_shorter_than_one_shingle(documents):
    with pytest.raises(ValueError, match="fewer than 3"):
        scan_licenses(documents(["text"]), [Template("X", "permissive", "two words")])


def test_job_matches_brute_force_on_sample_data(spark, sample_data, sample_texts):
    actual = dict(
        jobs.license_scan(spark, sample_data).select("doc_id", "licenses").collect()
    )
    assert actual == {
        doc_id: by_brute_force(text) for doc_id, text in sample_texts.items()
    }
    assert len({name for names in actual.values() for name in names}) >= 4
