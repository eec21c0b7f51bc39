import textwrap

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.corpora import collect_by_id, generate_text
from tests.llm.test_odd_rows import CONFLICTING_COLUMNS
from tillstar.llm import byte_bpe, tables
from tillstar.runtime.scratch import materialize


@pytest.fixture
def planted(spark, tmp_path, rng) -> tuple[str, dict]:
    """Write a dataset with one test case per stage and return its path and the expected texts."""
    vocabulary = generate_text(rng, 60).split()

    def make_text(n_words: int) -> str:
        return " ".join(rng.choices(vocabulary, k=n_words))

    clean_texts = {doc_id: make_text(80) for doc_id in range(10)} | {
        10: make_text(150_000)
    }
    footer = make_text(12)
    benchmark_text = make_text(25)
    clean_texts[0] += f"\n{footer}"
    rows = [
        *(
            (i, f"{body}\n{footer}!" if i == 1 else body)
            for i, body in clean_texts.items()
        ),
        *(
            (doc_id, make_text(80).upper().replace(" ", "!! "))
            for doc_id in (20, 21, 22)
        ),
        (23, None),
        (24, ""),
        (30, clean_texts[2]),
        (40, textwrap.fill(clean_texts[3], width=len(clean_texts[3]) * 2 // 3)),
        (50, f"{make_text(30)} {benchmark_text} {make_text(30)}"),
        (4, clean_texts[4]),
        (None, make_text(80)),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumns(
        {"lang": lit(None).cast("string"), "n_chars": length("text").cast("bigint")}
        | dict.fromkeys(CONFLICTING_COLUMNS, lit("other"))
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(0, 1), (1, 1), (2, 1), (10, 1), (20, 0), (21, 0), (5, None)]
    spark.createDataFrame(labels, ["doc_id", "quality"]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark = spark.createDataFrame([(0, benchmark_text)], ["item_id", "text"])
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), clean_texts


def test_each_stage_removes_expected_documents(spark, planted):
    data_dir, clean_texts = planted
    docs = source = tables.documents(spark, data_dir)
    for (name, stage), remaining_bad_ids in zip(
        corpus_pipeline.STAGES, [{30, 40, 50}, {40, 50}, {50}, set()]
    ):
        docs = materialize(stage(spark, docs, data_dir), name)
        assert docs.dtypes == source.dtypes
        assert collect_by_id(docs, "count") == dict.fromkeys(
            clean_texts.keys() | remaining_bad_ids, "other"
        )
    assert collect_by_id(docs, "text", "n_chars") == {
        i: (text, len(text)) for i, text in clean_texts.items()
    }


def test_tokens_decode_to_clean_texts(spark, planted):
    data_dir, clean_texts = planted
    decoded = byte_bpe.decode(
        corpus_pipeline.run(spark, data_dir), byte_bpe.load_default_vocabulary()
    )
    assert collect_by_id(decoded, "decoded") == {
        doc_id: text.encode() for doc_id, text in clean_texts.items()
    }
    assert decoded.filter("sha2(decoded, 256) <> decoded_sha256").isEmpty()


def test_each_stage_handles_empty_input(spark, data_dirs):
    empty_docs = tables.documents(spark, data_dirs["small"]).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty_docs, data_dirs["small"]).isEmpty()
