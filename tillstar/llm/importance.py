"""Quality selection by importance resampling (Xie et al., 2023).

Two generative bag-of-hashed-n-grams models are fitted: one on examples of the target distribution
and one on the whole corpus. A document's importance weight is the ratio of its probabilities
under the two. Adding Gumbel noise to the log weights and taking the top ``k`` samples ``k``
documents without replacement, each in proportion to its weight.

Well-written abusive text resembles the target in nearly all its n-grams. If some examples are
labelled harmful, a second ratio, of harmful to target word stems, filters out similar documents.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from tillstar.llm.arrays import GOLDEN_RATIO_64, Batches, Packed, mix64, split_batches
from tillstar.llm.corpus import (
    deduplicate_by_id,
    filter_by_id,
    map_batches,
    stored_result,
    select_texts,
)
from tillstar.llm.stems import (
    HarmThresholds,
    harm_scores,
    distinct_buckets_per_text,
    stem_buckets,
    discriminative_log_ratios,
)
from tillstar.llm.text import byte_classes, ngram_hashes, split_words
from tillstar.operators.ordering import with_row_number
from tillstar.runtime.scratch import materialize

# A token is a run of letters and digits, or a run of punctuation.
_TOKEN_BYTES = byte_classes(rb"[0-9A-Za-z\x80-\xFF]", rb"[!-~]")
_SHAPE_BYTES = byte_classes(rb"[a-z\x80-\xFF]", rb"[A-Z]", rb"[0-9]")

# The first two hold n-gram counts; the last two hold stem document frequencies in the examples.
_MODELS = ("raw", "target", "harmful", "harmless")


class ResamplingOptions(NamedTuple):
    """Options for model fitting and sampling.

    The target model is fitted on at most ``max_examples`` labelled documents, chosen by id hash;
    the raw model uses every document. ``smoothing`` is a pseudo-count per bucket that shrinks the
    target model towards the raw one. Log weights are normalised to a length of ``reference_ngrams``
    so that text length does not dominate; larger values reduce the effect of the noise.
    """

    bucket_bits: int = 18
    smoothing: float = 5.0
    reference_ngrams: int = 1000
    max_examples: int = 100_000
    seed: int = 0
    telling: HarmThresholds = HarmThresholds()


class _LogRatios(NamedTuple):
    """Per-bucket log ratios of target to raw n-grams, and of harmful to harmless stems."""

    quality: np.ndarray
    harm: np.ndarray


@stored_result
def importance_resample(
    docs: DataFrame,
    /,
    labels: DataFrame,
    keep_fraction: float | None = None,
    settings: ResamplingOptions = ResamplingOptions(),
) -> DataFrame:
    """Compute importance weights and sample from the non-empty documents that are not harmful.

    Returns one row per document: ``doc_id``, ``n_ngrams``, ``log_weight``, its sampling ``rank``,
    a ``kept`` flag, its ``harm`` score and the resulting ``harmful`` flag.

    ``labels`` has a ``doc_id``, a boolean ``wanted`` and, optionally, a boolean ``harmful``.
    ``keep_fraction`` is the fraction of eligible documents to sample. By default, the sample size
    is the number above the weight that best separates wanted from unwanted examples. The noise is
    derived from the id and seed, so reruns and task retries are deterministic; ties go to the
    smaller id.

    Null, empty and blank texts have a null weight. Like harmful texts, they have no rank and are
    not kept. Labels with a null or unknown id, or a null ``wanted``, are ignored. A document with
    several labels is wanted if all are wanted, and harmful if any is harmful. Without examples of
    both classes, the default sample includes every eligible document, and none is flagged harmful.
    Rows with a null id are dropped, rows that share an id are treated as one document, and empty
    input produces an empty result.
    """
    texts = select_texts(deduplicate_by_id(docs))
    examples = broadcast(_sample_examples(labels, texts, settings))
    log_ratios = _fit_log_ratios(texts, examples, settings)
    schema = "doc_id bigint, n_ngrams bigint, log_weight double, harm double"
    weights = map_batches(
        texts, _score_batches, schema, log_ratios=log_ratios, settings=settings
    )
    weights = materialize(weights, "weights")

    has_text = col("n_ngrams") > 0
    weight_threshold, harm_threshold = _fit_thresholds(
        weights.filter(has_text).join(examples, "doc_id"), settings
    )
    weights = weights.withColumn("harmful", col("harm") > harm_threshold)
    is_eligible = has_text & ~col("harmful")
    eligible = weights.filter(is_eligible)
    if keep_fraction is None:
        k = eligible.filter(col("log_weight") > weight_threshold).count()
    else:
        k = round(keep_fraction * eligible.count())
    random_bits = shiftrightunsigned(xxhash64("doc_id", lit(settings.seed)), 12)
    gumbel = -log(-log((random_bits + 0.5) / 2.0**52))
    perturbed = eligible.withColumn("key", col("log_weight") + gumbel)
    ranked = with_row_number(perturbed, [desc("key"), "doc_id"], "rank")
    is_sampled = coalesce(col("rank") <= k, lit(False))
    return ranked.unionByName(
        weights.filter(~is_eligible), allowMissingColumns=True
    ).select(
        "doc_id",
        "n_ngrams",
        "log_weight",
        "rank",
        is_sampled.alias("kept"),
        "harm",
        "harmful",
    )


def select_resampled(
    docs: DataFrame,
    labels: DataFrame,
    keep_fraction: float | None = None,
    settings: ResamplingOptions = ResamplingOptions(),
) -> DataFrame:
    """Return the documents sampled by ``importance_resample``, preserving all columns."""
    docs = deduplicate_by_id(docs)
    rejected = importance_resample(docs, labels, keep_fraction, settings).filter(
        "not kept"
    )
    return filter_by_id(docs, rejected, "anti")


def _sample_examples(
    labels: DataFrame, texts: DataFrame, settings: ResamplingOptions
) -> DataFrame:
    is_harmful = count_if("harmful") > 0 if "harmful" in labels.columns else lit(False)
    examples = (
        labels.groupBy("doc_id")
        .agg(bool_and("wanted").alias("wanted"), is_harmful.alias("harmful"))
        .dropna()
        .join(texts, "doc_id", "semi")
        .orderBy(xxhash64(lit(settings.seed), "doc_id"), "doc_id")
        .limit(settings.max_examples)
        .withColumn("harmless", col("wanted") & ~col("harmful"))
    )
    return materialize(examples, "examples")


def _fit_thresholds(
    examples: DataFrame, settings: ResamplingOptions
) -> tuple[float, float]:
    """Fit the log-weight threshold for ``wanted`` and the harm-score threshold for ``harmful``."""
    table = examples.select("log_weight", "harm", "wanted", "harmful").toArrow()
    weights, harm, is_target, is_harmful = (
        column.to_numpy() for column in table.columns
    )
    has_harm_label = is_target | is_harmful
    harm_threshold = -_find_best_threshold(
        -harm[has_harm_label],
        ~is_harmful[has_harm_label],
        settings.telling.false_alarm_cost,
    )
    return _find_best_threshold(weights, is_target), harm_threshold


def _find_best_threshold(
    scores: np.ndarray, is_positive: np.ndarray, false_negative_cost: float = 1.0
) -> float:
    """Return the score midpoint that best separates positives (above) from negatives (below)."""
    order = np.argsort(scores)
    scores = scores[order]
    is_positive = is_positive[order]
    split_indices = np.flatnonzero(np.diff(scores) > 0)
    if is_positive.all() or not is_positive.any() or not len(split_indices):
        return -np.inf
    best_split = split_indices[
        np.cumsum(np.where(is_positive, false_negative_cost, -1))[
            split_indices
        ].argmin()
    ]
    return float(scores[best_split : best_split + 2].mean())


def _fit_log_ratios(
    texts: DataFrame, examples: DataFrame, settings: ResamplingOptions
) -> _LogRatios:
    """Fit all models in one scan, collecting only one row per bucket to the driver."""
    labelled = texts.join(examples, "doc_id", "left").fillna(False)
    schema = ", ".join(f"{name} bigint" for name in ("bucket", *_MODELS))
    counts = map_batches(labelled, _count_batches, schema, bits=settings.bucket_bits)
    totals = counts.groupBy("bucket").sum(*_MODELS).toArrow()
    buckets, *sums = (column.to_numpy() for column in totals.columns)
    raw, target, harmful, harmless = models = np.zeros(
        (len(_MODELS), 1 << settings.bucket_bits)
    )
    models[:, buckets] = sums
    expected = raw * target.sum() / max(raw.sum(), 1)
    n_examples = examples.agg(count_if("harmful"), count_if("harmless")).first()
    return _LogRatios(
        np.log((target + settings.smoothing) / (expected + settings.smoothing)),
        discriminative_log_ratios(harmful, harmless, *n_examples, settings.telling),
    )


def _hash_stems(texts: pa.Array, bits: int) -> Packed:
    return stem_buckets(split_words(pc.ascii_lower(texts), _TOKEN_BYTES), bits)


def _hash_ngrams(texts: pa.Array, bits: int) -> list[Packed]:
    """Hash each text's unigrams, bigrams and token-shape bigrams into buckets.

    A shape encodes the classes of a token's first and last characters, and whether it repeats the
    previous token. Shapes capture all-caps or repetitive text regardless of vocabulary.
    """
    words = split_words(texts, _TOKEN_BYTES)
    tokens = words.hashes()
    is_repeat = np.append(tokens.values == np.roll(tokens.values, 1), False)
    is_repeat[tokens.bounds] = False
    first_class = _SHAPE_BYTES[words.data[words.starts]]
    last_class = _SHAPE_BYTES[words.data[words.ends - 1]]
    shapes = Packed(
        mix64((first_class * 8 + last_class * 2 + is_repeat[:-1]).astype(np.uint64)),
        tokens.bounds,
    )
    return [
        Packed(
            (ngrams.values * GOLDEN_RATIO_64 >> np.uint64(64 - bits)).view(np.int64),
            ngrams.bounds,
        )
        for ngrams in (tokens, ngram_hashes(tokens, 2), ngram_hashes(shapes, 2))
    ]


def _count_batches(batches: Batches, bits: int) -> Batches:
    """Pre-aggregate counts per partition so that shuffle size does not grow with partition size."""
    raw, target, harmful, harmless = models = np.zeros(
        (len(_MODELS), 1 << bits), np.int64
    )
    for batch in split_batches(batches):
        is_target = batch["wanted"].to_numpy(zero_copy_only=False)
        for ngrams in _hash_ngrams(batch["text"], bits):
            np.add.at(raw, ngrams.values, 1)
            np.add.at(target, ngrams.values[np.repeat(is_target, ngrams.lengths)], 1)
        for model, is_example in (harmful, batch["harmful"]), (
            harmless,
            batch["harmless"],
        ):
            np.add.at(
                model,
                distinct_buckets_per_text(
                    _hash_stems(batch["text"].filter(is_example), bits), bits
                ),
                1,
            )
    buckets = np.flatnonzero(models.any(axis=0))
    yield pa.record_batch([buckets, *models[:, buckets]], ["bucket", *_MODELS])


def _score_batches(
    batches: Batches, log_ratios: _LogRatios, settings: ResamplingOptions
) -> Batches:
    for batch in split_batches(batches):
        n_ngrams = np.zeros(len(batch), np.int64)
        log_ratio_sum = np.zeros(len(batch))
        for ngrams in _hash_ngrams(batch["text"], settings.bucket_bits):
            n_ngrams += ngrams.lengths
            log_ratio_sum += np.bincount(
                ngrams.owners(), log_ratios.quality[ngrams.values], len(batch)
            )
        log_weight = log_ratio_sum * settings.reference_ngrams / np.maximum(n_ngrams, 1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_ngrams": n_ngrams,
                "log_weight": pa.array(log_weight, mask=n_ngrams == 0),
                "harm": harm_scores(
                    _hash_stems(batch["text"], settings.bucket_bits), log_ratios.harm
                ),
            }
        )
