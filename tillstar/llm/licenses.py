"""License scanning by diagonal voting.

Each document's word k-grams are joined to an index of template k-grams. A hit votes for a
*diagonal*, the word offset at which the template would start. An inserted or deleted word shifts
later votes to an adjacent diagonal, so nearby diagonals are merged. Regions with enough votes are
then verified by word-level alignment with the template.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    lag,
    posexplode,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillstar.llm.alignment import find_approximate_matches
from tillstar.llm.arrays import Batches, split_batches
from tillstar.llm.corpus import (
    deduplicate_by_id,
    map_batches,
    stored_result,
    select_texts,
)
from tillstar.llm.license_templates import TEMPLATES, Template
from tillstar.llm.text import Words, byte_classes, ngram_hashes, split_words
from tillstar.operators.lookup import broadcast_if_small
from tillstar.runtime.scratch import materialize

_WORD_BYTES = byte_classes(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")

_MATCH_TYPE = pa.struct(
    {
        "template": pa.int32(),
        "label": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "score": pa.float64(),
    }
)
_SCAN_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)}
)


class _CompiledTemplate(NamedTuple):
    """A tokenized template with its edit budget and hashed k-grams."""

    label: str
    words: pa.BinaryArray
    budget: int
    k: int
    grams: np.ndarray


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, ngram_size: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the verified ``matches``, sorted by start, per document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A
    match has a ``template`` index and ``label``, 0-based ``start`` and exclusive ``end`` word
    offsets, and a ``score`` of 1 - word edits / template length. Templates that allow no edits
    report every occurrence; of overlapping fuzzy matches, only the best is reported.

    Null and empty texts have no words. Rows with a null id are dropped, rows that share an id are
    treated as one document, and empty input produces an empty result.
    """
    wordings = [_compile_template(template, ngram_size) for template in templates]
    texts = select_texts(deduplicate_by_id(docs))
    texts_with_regions = texts.join(
        broadcast_if_small(_voted_regions(texts, wordings)), "doc_id", "left"
    )
    return map_batches(
        texts_with_regions,
        _verify_batches,
        from_arrow_schema(_SCAN_SCHEMA),
        wordings=wordings,
    )


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), _WORD_BYTES)


def _compile_template(template: Template, ngram_size: int) -> _CompiledTemplate:
    """Tokenize and hash a template, reducing ``k`` if the allowed edits could alter every k-gram."""
    words = _tokenize(pa.array([template.text]))
    n_words = len(words.starts)
    if not n_words or not 0 < template.min_score <= 1:
        raise ValueError(f"{template} needs words and a score above 0 and at most 1")
    max_edits = int(n_words * (1 - template.min_score) + 1e-9)
    k = min(ngram_size, n_words // (max_edits + 1))
    ngrams = ngram_hashes(words.hashes(), k).values.view(np.int64)
    return _CompiledTemplate(template.label, words.spellings(), max_edits, k, ngrams)


@stored_result
def _voted_regions(texts: DataFrame, wordings: list[_CompiledTemplate]) -> DataFrame:
    """Find the word ranges in each document that may match a template.

    An edit alters at most ``k`` k-grams and shifts the diagonal by at most one, so a match within
    the edit budget has at least ``needed`` votes on diagonals no further apart than the budget.
    """
    template_ngrams = [
        (
            ngram,
            template,
            offset,
            len(compiled.words),
            compiled.budget,
            len(compiled.grams) - compiled.k * compiled.budget,
        )
        for template, compiled in enumerate(wordings)
        for offset, ngram in enumerate(compiled.grams.tolist())
    ]
    schema = (
        "gram bigint, template int, offset int, n_words int, budget int, needed int"
    )
    template_ngrams = materialize(
        texts.sparkSession.createDataFrame(template_ngrams, schema), "template-grams"
    )
    sizes = {compiled.k for compiled in wordings}
    doc_ngrams = map_batches(
        texts, _gram_batches, "doc_id bigint, grams array<bigint>", sizes=sizes
    )
    votes = (
        doc_ngrams.select("doc_id", posexplode("grams").alias("position", "gram"))
        .join(broadcast_if_small(template_ngrams), "gram")
        .withColumn("diagonal", col("position") - col("offset"))
        .groupBy("doc_id", "template", "n_words", "budget", "needed", "diagonal")
        .count()
    )
    window = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    is_new_region = col("diagonal") - lag("diagonal").over(window) > col("budget")
    regions = (
        votes.withColumn("is_apart", is_new_region)
        .withColumn("region", count_if("is_apart").over(window))
        .groupBy("doc_id", "template", "region", "needed")
        .agg(
            F.sum("count").alias("votes"),
            F.min(expr("greatest(diagonal - budget, 0)")).alias("start"),
            F.max(expr("diagonal + n_words + budget")).alias("end"),
        )
        .where("votes >= needed")
    )
    region = struct("template", "start", "end")
    return regions.groupBy("doc_id").agg(collect_list(region).alias("regions"))


def _gram_batches(batches: Batches, sizes: set[int]) -> Batches:
    for batch in split_batches(batches):
        word_hashes = _tokenize(batch["text"]).hashes()
        for k in sizes:
            ngrams = ngram_hashes(word_hashes, k)
            ngrams = ngrams._replace(values=ngrams.values.view(np.int64))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "grams": ngrams.to_lists()}
            )


def _verify_batches(batches: Batches, wordings: list[_CompiledTemplate]) -> Batches:
    for batch in split_batches(batches):
        matches = [[] for _ in range(len(batch))]
        for row in np.flatnonzero(batch["regions"].is_valid()):
            doc_words = _tokenize(batch["text"][row : row + 1]).spellings()
            for region in batch["regions"][row].as_py():
                matches[row].extend(_find_matches(doc_words, wordings, **region))
            matches[row].sort(key=lambda match: (match["start"], match["template"]))
        n_words = np.diff(_tokenize(batch["text"]).bounds)
        columns = [batch["doc_id"], n_words, pa.array(matches, pa.list_(_MATCH_TYPE))]
        yield pa.record_batch(columns, _SCAN_SCHEMA)


def _find_matches(
    doc_words: pa.BinaryArray,
    wordings: list[_CompiledTemplate],
    template: int,
    start: int,
    end: int,
) -> Iterator[dict]:
    compiled = wordings[template]
    pattern, text = (
        pc.index_in(words, compiled.words).fill_null(-1).to_numpy()
        for words in (compiled.words, doc_words[start:end])
    )
    is_matched = np.zeros(len(text), bool)
    for edits, match_start, match_end in sorted(
        find_approximate_matches(pattern, text, compiled.budget)
    ):
        if compiled.budget and is_matched[match_start:match_end].any():
            continue
        is_matched[match_start:match_end] = True
        yield {
            "template": template,
            "label": compiled.label,
            "start": start + match_start,
            "end": start + match_end,
            "score": 1 - edits / len(pattern),
        }
