import math

import pytest
from pyspark.sql.functions import avg, col, expr

from tests.llm.corpora import collect_by_id, create_documents_df, generate_text
from tillstar.llm import tables
from tillstar.llm.importance import ResamplingOptions, importance_resample


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, wanted boolean")


def test_resampling_agrees_with_held_out_labels(spark, data_dirs):
    docs = tables.documents(spark, data_dirs["medium"])
    labels = tables.quality_labels(spark, data_dirs["medium"]).drop("harmful")
    resampled = importance_resample(docs, labels.filter("doc_id % 2 = 0"))
    held_out = resampled.join(labels.filter("doc_id % 2 = 1"), "doc_id").groupBy(
        "wanted"
    )
    keep_rates = dict(held_out.agg(avg(col("kept").cast("int"))).collect())
    assert keep_rates[True] >= 0.99 and keep_rates[False] <= 0.1


def test_drops_toxic_and_keeps_clean_held_out_documents(spark, data_dirs):
    docs = tables.documents(spark, data_dirs["large"])
    labels = tables.quality_labels(spark, data_dirs["large"])
    resampled = importance_resample(docs, labels.filter("doc_id % 3 > 0")).select(
        "doc_id", "kept"
    )
    held_out = resampled.join(labels.filter("doc_id % 3 = 0"), "doc_id").groupBy(
        expr("case when harmful then 'toxic' when wanted then 'clean' else 'junk' end")
    )
    keep_rates = dict(held_out.agg(avg(col("kept").cast("int"))).collect())
    assert (
        keep_rates["clean"] >= 0.99
        and max(keep_rates["toxic"], keep_rates["junk"]) <= 0.1
    )


def test_excludes_unseen_variants_of_toxic_words(spark, rng, either_limits):
    vocabulary = generate_text(rng, 40).split()

    def make_text(*extra_words: str, n_words: int = 60) -> str:
        return " ".join([*rng.choices(vocabulary, k=n_words), *extra_words])

    # The toxic words are synthetic.
    texts = [make_text() for _ in range(40)] + [
        make_text("snorgle", f"snorg{suffix}") for suffix in "asioy"
    ]
    texts += [
        make_text("SNORGISH", "Snorgness"),
        make_text("snorgle", n_words=5000),
        make_text(),
        None,
    ]
    label_rows = [(doc_id, True, doc_id >= 40) for doc_id in range(1, 45)]
    label_rows += [(0, True, None), (44, True, False)]
    labels = spark.createDataFrame(
        label_rows, "doc_id bigint, wanted boolean, harmful boolean"
    )
    result = importance_resample(create_documents_df(spark, texts), labels)
    assert set(collect_by_id(result.filter("harmful"), "harm")) == set(range(40, 46))
    assert collect_by_id(result.filter("not kept"), "rank") == dict.fromkeys(
        [*range(40, 46), 48]
    )


def test_weight_is_likelihood_ratio(spark):
    docs = create_documents_df(spark, ["good"] * 3 + ["bad", "", None])
    label_rows = [
        (0, True),
        (1, True),
        (3, False),
        (2, None),
        (None, True),
        (99, False),
    ]
    settings = ResamplingOptions(smoothing=1, reference_ngrams=100)
    result = importance_resample(
        docs, create_labels_df(spark, label_rows), settings=settings
    )
    good_weight = 100 * math.log((2 + 1) / (1.5 + 1))
    bad_weight = 100 * math.log((0 + 1) / (0.5 + 1))
    expected = dict(
        enumerate([good_weight, good_weight, good_weight, bad_weight, None, None])
    )
    assert collect_by_id(result, "log_weight") == pytest.approx(expected)
    assert collect_by_id(result, "kept") == {doc_id: doc_id < 3 for doc_id in range(6)}


def test_samples_documents_in_proportion_to_weight(spark, either_limits):
    texts = ["good", "bad"] * 5000
    labels = create_labels_df(
        spark, [(i, True) for i in [*range(0, 600, 2), *range(1, 200, 2)]]
    )
    settings = ResamplingOptions(smoothing=1e-9, reference_ngrams=1)

    def sample_doc_ids(n_partitions: int, seed: int) -> set[int]:
        docs = create_documents_df(spark, texts, n_partitions)
        sample = importance_resample(docs, labels, 0.05, settings._replace(seed=seed))
        return set(collect_by_id(sample.filter("kept"), "rank"))

    sample = sample_doc_ids(n_partitions=2, seed=0)
    assert len(sample) == 500
    assert sum(doc_id % 2 == 0 for doc_id in sample) / 500 == pytest.approx(
        0.75, abs=0.06
    )
    assert (
        sample
        == sample_doc_ids(n_partitions=5, seed=0)
        != sample_doc_ids(n_partitions=2, seed=1)
    )


def test_keeps_all_non_blank_documents_without_labels(spark):
    result = importance_resample(
        create_documents_df(spark, ["one", "two", " "]), create_labels_df(spark, [])
    )
    assert collect_by_id(result, "log_weight", "kept") == {
        0: (0, True),
        1: (0, True),
        2: (None, False),
    }
