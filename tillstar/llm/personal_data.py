"""Personal data (PII) detection using rules and bootstrapping. No Python runs on the executors.

Email addresses, IP addresses, card numbers and phone numbers are matched by regex and used as
seeds. The context around a seed, such as ``call me on _``, is a lexical pattern. Patterns and the
distinct values they match form a bipartite graph that is scored iteratively: a pattern gets the
average score of its values, and a value gets the maximum score of its patterns. Values found in
one iteration provide evidence for new patterns in the next.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    forall,
    inline,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from tillstar.llm.corpus import deduplicate_by_id, stored_result, select_texts
from tillstar.operators.lookup import lookup
from tillstar.runtime.scratch import materialize

LEARNED_KIND = "identifier"

_CONTEXT_CHARS = 48
# Use decimal scores so that sums do not depend on row order.
_SCORE_TYPE = "decimal(7, 6)"


class Rule(NamedTuple):
    """Detection rule for one kind of span: a regex and a validator that each match must pass."""

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = lambda value: lit(True)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = transform(regexp_extract_all(reverse(value), lit("[0-9]"), 0), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return length(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


# Quantifiers are possessive and matches are anchored to the start of a run. This gives the same
# matches as the plain regexes, in linear time and without recursion, even on very long runs of
# digits or letters.
SEED_RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Rule("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    Rule("card", r"[0-9](?:[ -]?[0-9]){12,}+", _is_card_number),
    Rule("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
)

# Candidate values for learned patterns: seven or more digits with optional separators, a token of
# seven or more characters containing a digit, or an @handle. Ordinary words never qualify.
_CANDIDATE_RULE = Rule(
    LEARNED_KIND,
    r"(?<![\w-])(?:[0-9](?:[ ./-]?[0-9]){6,}+\w*+|(?=[A-Za-z_-]*+[0-9])\w[\w-]{6,}+|@\w{3,}+)",
)

KINDS = tuple(rule.kind for rule in (*SEED_RULES, _CANDIDATE_RULE))


@stored_result
def find_personal_data(
    docs: DataFrame,
    /,
    min_confidence: float = 0.6,
    min_support: int = 3,
    min_cue_share: float = 0.005,
    iterations: int = 3,
) -> DataFrame:
    """Find personal data spans in each document.

    Returns one row per span with ``doc_id``, ``kind``, ``start``, ``end``, ``value`` and
    ``confidence``. Offsets are in code points, zero-based and end-exclusive. Each seed rule yields
    its leftmost, non-overlapping matches that pass validation, with confidence 1. Every occurrence
    of a learned value is labeled ``identifier`` unless it overlaps a seed.

    A pattern is trusted once it matches ``min_support`` known values and its confidence,
    ``sum(known value scores) / (total values + 1)``, reaches ``min_confidence``. Only distinct
    values count, so duplicate documents add no evidence. A pattern must also contain a *cue word*:
    one that appears next to a value in at least ``min_cue_share`` of its corpus occurrences, which
    excludes words like ``the``. Lines are deduplicated by word sequence before counting
    occurrences, so duplicates do not penalize a cue word.

    Null and empty texts have no spans. Rows with a null id are dropped, rows are deduplicated by
    id, and empty input returns an empty result.
    """
    texts = select_texts(deduplicate_by_id(docs))
    mentions = materialize(_extract_mentions(texts), "mentions")
    graph = materialize(
        _build_pattern_graph(mentions, texts, min_cue_share), "pattern-graph"
    )
    is_seed = col("kind") != LEARNED_KIND
    seeds = mentions.filter(is_seed).withColumn("score", lit(1).cast(_SCORE_TYPE))

    known_values = materialize(
        seeds.select("value", "score").distinct(), "known-values"
    )
    is_trusted = (col("support") >= min_support) & (col("score") >= min_confidence)
    for _ in range(iterations):
        trusted_patterns = materialize(
            _score_patterns(graph, known_values).filter(is_trusted), "patterns"
        )
        if trusted_patterns.isEmpty():
            break
        extracted = lookup(graph, trusted_patterns, ["pattern"], "inner")
        scores = known_values.unionByName(extracted.select("value", "score")).groupBy(
            "value"
        )
        known_values = materialize(
            scores.agg(F.max("score").alias("score")), "known-values"
        )

    spans = seeds.unionByName(
        lookup(mentions.filter(~is_seed), known_values, ["value"], "inner")
    )
    confidence = col("score").cast("double").alias("confidence")
    return spans.select("doc_id", "kind", "start", "end", "value", confidence)


def _build_pattern_graph(
    mentions: DataFrame, texts: DataFrame, min_cue_share: float
) -> DataFrame:
    """Return distinct (``pattern``, ``value``) edges for patterns that contain a cue word."""

    def extract_words(text: Column) -> Column:
        return regexp_extract_all(text, lit(r"\p{L}++"), 0)

    edges = mentions.select(explode("patterns").alias("pattern"), "value")
    edges = edges.select("*", explode(extract_words(col("pattern"))).alias("word"))
    value_counts = edges.groupBy("word").agg(count_distinct("value").alias("n_values"))
    lines = texts.select(explode(split(lower("text"), "\n")).alias("line"))
    distinct_lines = lines.select(
        array_join(extract_words(col("line")), " ").alias("wording")
    ).distinct()
    word_counts = (
        distinct_lines.select(explode(split("wording", " ")).alias("word"))
        .groupBy("word")
        .count()
    )
    word_stats = value_counts.join(word_counts, "word")
    cue_words = materialize(
        word_stats.filter(col("n_values") >= min_cue_share * col("count")), "cues"
    )
    return (
        lookup(edges, cue_words, ["word"], "semi").select("pattern", "value").distinct()
    )


def _score_patterns(graph: DataFrame, known_values: DataFrame) -> DataFrame:
    confidence = F.sum("score") / (count("*") + 1)
    by_pattern = lookup(graph, known_values, ["value"]).groupBy("pattern")
    return by_pattern.agg(
        count("score").alias("support"), confidence.cast(_SCORE_TYPE).alias("score")
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Extract seeds and any candidates not overlapping a seed, with offsets and ``patterns``."""
    rules = (*SEED_RULES, _CANDIDATE_RULE)
    match_cols = {
        rule.kind: regexp_extract_all("text", lit(rule.pattern), 0) for rule in rules
    }
    gap_cols = {
        f"{rule.kind}_gaps": when(size(rule.kind) > 0, split("text", rule.pattern))
        for rule in rules
    }
    # Every rule requires a digit or "@", so a single prefilter skips texts that contain neither.
    matches = (
        texts.filter(col("text").rlike("[0-9@]"))
        .withColumns(match_cols)
        .withColumns(gap_cols)
    )
    matches = matches.select(
        "doc_id", inline(concat(*map(_extract_matches_with_context, rules)))
    )

    # A match's end offset is the cumulative sum of gap and match lengths.
    match_window = Window.partitionBy("doc_id", "kind").orderBy("number")
    spans = (
        matches.repartition("doc_id")
        .withColumn("end", F.sum(col("gap") + length("value")).over(match_window))
        .withColumn("start", col("end") - length("value"))
        .filter("accepted")
    )
    is_seed = col("kind") != LEARNED_KIND
    doc_window = Window.partitionBy("doc_id")
    prev_seed_end = F.max(when(is_seed, col("end"))).over(doc_window.orderBy("start"))
    next_seed_start = F.min(when(is_seed, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps_seed = (prev_seed_end > col("start")) | (next_seed_start < col("end"))
    return (
        spans.withColumn("overlaps", coalesce(overlaps_seed, lit(False)))
        .filter(is_seed | ~col("overlaps"))
        .select(
            "doc_id",
            "kind",
            "start",
            "end",
            "value",
            _context_patterns().alias("patterns"),
        )
    )


def _extract_matches_with_context(rule: Rule) -> Column:
    """Return each match with the length of the preceding gap and its left and right context."""
    gaps = col(f"{rule.kind}_gaps")

    def to_match_struct(value: Column, index: Column) -> Column:
        return struct(
            lit(rule.kind).alias("kind"),
            index.alias("number"),
            value.alias("value"),
            rule.accepts(value).alias("accepted"),
            length(gaps[index]).alias("gap"),
            right(gaps[index], lit(_CONTEXT_CHARS)).alias("before"),
            left(gaps[index + 1], lit(_CONTEXT_CHARS)).alias("after"),
        )

    return transform(rule.kind, to_match_struct)


def _context_patterns() -> Column:
    """Build patterns from the previous word, previous two words and next word, with punctuation."""

    def extract_context(col_name: str, regex: str) -> Column:
        return regexp_substr(regexp_replace(lower(col_name), r"\s+", " "), lit(regex))

    placeholder = lit("_")
    return array_compact(
        array(
            concat(extract_context("before", r"\p{L}++\P{L}*+\z"), placeholder),
            concat(
                extract_context("before", r"\p{L}++\P{L}++\p{L}++\P{L}*+\z"),
                placeholder,
            ),
            concat(placeholder, extract_context("after", r"\A\P{L}*+\p{L}++")),
        )
    )
