import pytest

from tests.comparison import collect_row_counts
from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    edit_distance,
    generate_text,
    add_typos,
)
from tillstar.llm import queries, tables
from tillstar.llm.contamination import find_leaks


def create_items_df(spark, texts):
    return create_documents_df(spark, texts).toDF("item_id", "text")


def min_edit_rate(item: str, text: str) -> float | None:
    """Return the lowest edit rate of ``item`` or any of its 100-character windows in ``text``.

    Returns None if no match is within the edit threshold. Assumes ``item`` is under 150 characters.
    """
    rates = [
        edits / len(passage)
        for passage in {item, *(item[pos : pos + 100] for pos in range(len(item) - 99))}
        if (edits := edit_distance(passage, text, True))
        <= min(len(passage) // 10, len(passage) // 8 - 1)
    ]
    return min(rates, default=None)


def test_detects_passage_length_quote_at_any_offset(spark, rng):
    items = [
        generate_text(rng, 120).replace(" ", "")[:n] for n in (101, 149, 150, 249, 394)
    ]
    texts, expected = [], {}
    for item_id, item in enumerate(items):
        for start in range(len(item) - 99):
            quote = item[start : start + 100]
            # Inject as many synthetic typos as the edit threshold allows.
            noisy_quote = "".join(
                "0" if pos % 10 == 7 else c for pos, c in enumerate(quote)
            )
            # A 150-character item has 75-character passages, which may give a slightly lower rate.
            passages = [item[pos : pos + 75] for pos in (0, 37, 75) if len(item) == 150]
            rate = min(
                [
                    0.1,
                    *(
                        edit_distance(passage, noisy_quote, True) / 75
                        for passage in passages
                    ),
                ]
            )
            expected |= {len(texts): (item_id, 0.0), len(texts) + 1: (item_id, rate)}
            texts += [quote, noisy_quote]
    leaks_df = find_leaks(
        create_documents_df(spark, texts), create_items_df(spark, items)
    )
    assert collect_by_id(leaks_df, "item_id", "edit_rate") == expected


def test_detects_leaks_despite_case_punctuation_and_partial_quotes(spark, rng):
    item = generate_text(rng, 60)
    texts = [
        f"Intro. {item.upper().replace(' ', ',  ')}!",
        f"{generate_text(rng, 20)} {item[130:300]} {generate_text(rng, 20)}",
        item[:55],
        item[55:110],
        "yes",
        None,
    ]
    items_df = create_items_df(spark, {4: item, 5: "Yes", 6: None, 7: "?" * 50})
    leaks_df = find_leaks(
        create_documents_df(spark, texts, n_partitions=1), items_df.union(items_df)
    )
    assert collect_row_counts(leaks_df) == {(0, 4, 0.0): 1, (1, 4, 0.0): 1}


@pytest.mark.parametrize("block_chars", [150, 100_000])
def test_filter_has_no_false_negatives_within_edit_threshold(spark, rng, block_chars):
    items = [
        generate_text(rng, 30).replace(" ", "")[:n] for n in (24, 40, 80, 90, 120)
    ] + ["ab" * 40]
    texts = [
        generate_text(rng, rng.randint(0, 1))
        + add_typos(rng, item, n)
        + generate_text(rng, rng.randint(0, 1))
        for item in items * 2
        for n in range(len(item) // 6)
    ]
    # Evenly spaced edits leave the fewest q-grams intact.
    texts += [
        "".join("Q" if pos % 10 == 7 else c for pos, c in enumerate(item))
        for item in items
    ]
    expected = {
        (doc_id, item_id, rate)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (rate := min_edit_rate(item, text.lower())) is not None
    }
    leaks_df = find_leaks(
        create_documents_df(spark, texts),
        create_items_df(spark, items),
        block_chars=block_chars,
    )
    assert set(collect_row_counts(leaks_df)) == expected
    assert len(texts) // 2 < len(expected) < len(texts)


def test_detects_leak_among_millions_of_qgram_hits(spark, rng):
    item = generate_text(rng, 15)
    docs = create_documents_df(spark, ["ha " * 20_000 + item + " ha" * 20_000])
    leaks_df = find_leaks(docs, create_items_df(spark, [item, "ha " * 30]))
    assert set(collect_row_counts(leaks_df, "item_id")) == {(0,), (1,)}


def test_empty_benchmark_returns_no_leaks(spark):
    assert find_leaks(
        create_documents_df(spark, ["some text"]), create_items_df(spark, [])
    ).isEmpty()


def test_query_flags_documents_containing_benchmark_items(spark, data_dirs):
    texts = collect_by_id(tables.documents(spark, data_dirs["medium"]), "text")
    items = sorted(tables.benchmark(spark, data_dirs["medium"]).collect())
    item_ids_by_doc = {
        doc_id: [item_id for item_id, item in items if item.lower() in text.lower()]
        for doc_id, text in texts.items()
    }
    result_df = queries.benchmark_contamination(spark, data_dirs["medium"])
    expected = {doc_id: (bool(ids), ids) for doc_id, ids in item_ids_by_doc.items()}
    assert collect_by_id(result_df, "contaminated", "item_ids") == expected
    assert any(item_ids_by_doc.values())
