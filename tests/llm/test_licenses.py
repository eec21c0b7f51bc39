import re

import pytest

from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    edit_distance,
    generate_text,
)
from tillstar.llm import queries, tables
from tillstar.llm.license_templates import FAMILY_NAMES, NOTICES, Template
from tillstar.llm.licenses import scan_licenses


def reference_split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xFF]+", (text or "").encode().lower())


def test_matches_every_phrase_occurrence(spark):
    texts = [
        "MIT-License; mit_license mit",
        "smit license, mit licenseé",
        "ha ha ha",
        None,
    ]
    result = scan_licenses(
        create_documents_df(spark, texts),
        [*FAMILY_NAMES, Template("joke", "ha ha", 1.0)],
    )
    assert collect_by_id(result, "n_words", "matches") == {
        0: (5, [(0, "mit", 0, 2, 1.0), (0, "mit", 2, 4, 1.0)]),
        1: (4, []),
        2: (3, [(3, "joke", 0, 2, 1.0), (3, "joke", 1, 3, 1.0)]),
        3: (0, []),
    }


def test_merges_hits_on_adjacent_diagonals_into_one_match(spark):
    template = Template("own", "a b c d e f g h i j")
    text = "x a b c d NEW e f g i j y a b c d e f g h i j"
    matches = collect_by_id(
        scan_licenses(create_documents_df(spark, [text]), [template]), "matches"
    )
    assert matches == {0: [(0, "own", 1, 11, 0.8), (0, "own", 12, 22, 1.0)]}


def test_edited_notices_match_brute_force(spark, either_limits, rng):
    def apply_random_edits(notice: Template) -> str:
        words = notice.text.split()
        for _ in range(rng.randint(0, len(words) // 3)):
            offset = rng.randrange(len(words))
            words[offset : offset + rng.randint(0, 1)] = ["other"] * rng.randint(0, 1)
        return " ".join(
            [
                generate_text(rng, rng.randint(0, 9)),
                *words,
                generate_text(rng, rng.randint(0, 9)),
            ]
        )

    texts = [apply_random_edits(notice) for notice in NOTICES * 12]
    matches = collect_by_id(
        scan_licenses(create_documents_df(spark, texts), NOTICES), "matches"
    )
    for doc_id, text in enumerate(texts):
        notice_words = {
            notice.label: reference_split_words(notice.text) for notice in NOTICES
        }
        words = reference_split_words(text)
        scores = {
            k: 1 - edit_distance(w, words, True) / len(w)
            for k, w in notice_words.items()
        }
        expected = {label: score for label, score in scores.items() if score >= 0.8}
        assert {match.label: match.score for match in matches[doc_id]} == pytest.approx(
            expected
        )
    assert 0 < sum(map(bool, matches.values())) < len(texts)


def test_query_counts_license_family_names(spark, data_dirs):
    texts = collect_by_id(tables.documents(spark, data_dirs["medium"]), "text")
    rows = queries.license_labels(spark, data_dirs["medium"]).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    phrases = {
        template.label: reference_split_words(template.text)
        for template in FAMILY_NAMES
    }
    for row in rows:
        words = reference_split_words(texts[row.doc_id])
        labels_by_offset = {
            offset: label
            for offset in range(len(words))
            for label, phrase in phrases.items()
            if words[offset : offset + len(phrase)] == phrase
        }
        assert (row.n_words, row.n_base) == (len(words), len(labels_by_offset))
        assert row.first_word == min(labels_by_offset, default=None)
        assert row.last_word == max(labels_by_offset, default=None)
        assert row.base_labels == ",".join(sorted(set(labels_by_offset.values())))
        assert set(labels_by_offset.values()) <= set(row.labels.split(","))
        assert row.score == bool(row.labels)
    assert {"cc-by-nc", "all-rights-reserved"} <= {row.labels for row in rows}
