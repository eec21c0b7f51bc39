"""PII detection tests. All addresses, card numbers, phone numbers and keys are synthetic."""

import hashlib
import re
from itertools import permutations

from tests.comparison import collect_row_counts
from tests.llm.corpora import collect_by_id, create_documents_df
from tillstar.llm import queries, tables
from tillstar.llm.personal_data import find_personal_data


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(d << i % 2, 10))
            for i, d in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 13 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_seed_spans_match_reference_regexes(spark, either_limits, rng):
    fragments = [
        *"ab_.@+-() \n😀é09",
        *(
            "a@b.c",
            "x.y@example.org",
            "1.2.3.4",
            "256.1.1.1",
            "0000255.",
            "99999999999.",
        ),
        *(
            "4111 1111 1111 1111",
            "4111-1111-1111-1112",
            "4222222222222",
            "+1 (202) 555-0100",
        ),
    ]
    texts = [None, "", *("".join(rng.choices(fragments, k=25)) for _ in range(300))]
    result = find_personal_data(create_documents_df(spark, texts), iterations=1).filter(
        "kind <> 'identifier'"
    )
    expected = [
        (i, *span) for i, text in enumerate(texts) for span in reference_spans(text)
    ]
    assert {kind for _, kind, _, _ in expected} == set(REFERENCE_RULES)
    assert sorted(
        collect_row_counts(result, "doc_id", "kind", "start", "end").elements()
    ) == sorted(expected)


def test_long_repetitive_input_does_not_overflow_stack_or_hang(spark):
    texts = [
        "7" * 300_000,
        "1 " * 150_000 + "x",
        "a" * 300_000,
        "a@b" + ".c" * 100_000,
        "1." * 9000,
    ]
    result = find_personal_data(create_documents_df(spark, texts), iterations=0)
    assert collect_row_counts(result, "doc_id", "kind") == {
        (3, "email"): 1,
        (4, "ip"): 2250,
    }


def test_learned_identifiers_bootstrap_new_patterns(spark):
    texts = [
        *(f"Please contact me at user{i}@example.org" for i in range(20)),
        *(f"Please contact me at @handle_{i}" for i in range(6)),
        *(f"Member number: @handle_{i}" for i in range(6)),
        *(f"Member number: user{i}@example.org" for i in range(2)),
        "Member number: QX-55012-B",
        "She mentioned QX-55012-B in passing",
        "Please contact me at home",
        *(f"Catalogue entry 97800000{i:02d}" for i in range(20)),
        *(f"Catalogue entry 10.0.0.{i}" for i in range(4)),
    ]

    def collect_identifiers(iterations: int):
        result = find_personal_data(
            create_documents_df(spark, texts), iterations=iterations
        )
        return collect_row_counts(
            result.filter("kind = 'identifier' and confidence between 0.6 and 1"),
            "value",
        )

    handles = {(f"@handle_{i}",): 2 for i in range(6)}
    assert collect_identifiers(1) == handles
    assert collect_identifiers(3) == handles | {("QX-55012-B",): 2}


def test_common_word_is_not_learned_as_pattern(spark):
    texts = [*(f"the user{i}@example.org" for i in range(9)), "the QX-55012-B"]

    def count_identifiers(*extra_texts: str) -> int:
        result = find_personal_data(
            create_documents_df(spark, [*texts, *extra_texts]), iterations=1
        )
        return result.filter("kind = 'identifier'").count()

    assert (count_identifiers(), count_identifiers("the end " * 3000)) == (1, 0)


def test_duplicates_and_footers_do_not_suppress_context_patterns(spark):
    # The email addresses, member number and footers are synthetic.
    words = map("".join, permutations("abcdefg"))
    texts = [
        *(f"contact user{i}@example.org" for i in range(9)),
        "contact QX-55012-B",
        *["Contact the shop"] * 2500,
        *(f"{word}\nContact us, page {i}" for i, word in enumerate(words)),
    ]
    result = find_personal_data(create_documents_df(spark, texts), iterations=1)
    assert collect_row_counts(result.filter("kind = 'identifier'"), "value") == {
        ("QX-55012-B",): 1
    }


def test_query_lists_and_hashes_spans(spark, data_dirs):
    texts = collect_by_id(tables.documents(spark, data_dirs["medium"]), "text")
    rows = queries.personal_data_spans(spark, data_dirs["medium"]).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert re.fullmatch(
            rf"{serialized}(,?identifier:\d+:\d+){{{row.n_learnt}}}", row.spans
        )
        assert [row[f"n_{kind}"] for kind in REFERENCE_RULES] == [
            serialized.count(k) for k in REFERENCE_RULES
        ]
