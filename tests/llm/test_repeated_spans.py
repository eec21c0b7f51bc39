import hashlib
import re

import pytest

from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    generate_text,
    add_typos,
)
from tillstar.llm import queries, tables
from tillstar.llm.repeated_spans import remove_repeated_spans


def reference_span_removal(
    texts: dict[int, str | None], min_length: int
) -> dict[int, tuple]:
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        kept_bytes = bytes(byte for byte, is_masked in zip(data, mask) if not is_masked)
        result[doc_id] = (
            len(data),
            [match.span() for match in re.finditer(b"x+", mask)],
            kept_bytes,
        )
    return result


def run_span_removal(spark, texts, min_length=100) -> dict[int, tuple]:
    result = remove_repeated_spans(create_documents_df(spark, texts), min_length)
    return collect_by_id(result, "n_bytes", "removed", "kept")


def test_removes_only_later_occurrences_meeting_min_length(spark, rng):
    passage = generate_text(rng, 30)[:100]
    texts = {3: f"<{passage}>", -1: f"[{passage}]", 4: passage[:99]}
    texts |= {5: "a" * 101, 6: "é" * 51, 7: None}
    result = run_span_removal(spark, texts)
    assert result[3] == (102, [(1, 101)], b"<>")
    assert result[5] == (101, [(1, 101)], b"a")
    assert result[6] == (102, [(2, 102)], "é".encode())
    assert result[-1][1] == result[4][1] == result[7][1] == []


def test_repeated_spans_do_not_cross_document_boundaries(spark, rng):
    passage = generate_text(rng, 40)[:160]
    result = run_span_removal(spark, [passage[:80], passage[80:], passage])
    assert [spans for _, spans, _ in result.values()] == [[], [], []]


@pytest.mark.parametrize("length", [8, 21, 100])
def test_edge_cases_match_brute_force(spark, either_limits, rng, length):
    base = generate_text(rng, 200)
    footer = generate_text(rng, 12)
    texts = [
        *(add_typos(rng, base, n_edits) for n_edits in range(12)),
        *(
            f"{generate_text(rng, 9)}{footer}{rng.choice([base, generate_text(rng, 20)])[:60]}"
            for _ in range(25)
        ),
        *(
            generate_text(rng, 40)[:period] * (330 // period)
            for period in (1, 2, 7, 33, 69, 70, 101, 130)
        ),
        *(
            (generate_text(rng, 20)[:period] * 200)[: length + period]
            for period in (1, 3, 10, 50)
        ),
        *("".join(rng.choices("aé", [12, 1], k=600)) for _ in range(8)),
        *[base, "", None] * 2,
    ]
    rng.shuffle(texts)
    assert run_span_removal(spark, texts, length) == reference_span_removal(
        dict(enumerate(texts)), length
    )


def test_query_matches_brute_force(spark, data_dirs):
    texts = collect_by_id(tables.documents(spark, data_dirs["small"]), "text")
    result = queries.repeated_span_removal(spark, data_dirs["small"])
    assert collect_by_id(result, "n_bytes", "n_removed", "n_spans", "kept_sha256") == {
        doc_id: (
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, spans, kept_bytes) in reference_span_removal(
            texts, 100
        ).items()
    }
