"""Recommend products using item-based collaborative filtering on co-purchases."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    stack,
    struct,
    xxhash64,
    zeroifnull,
)

from tillstar.operators.cooccurrence import count_cooccurrences
from tillstar.runtime.scratch import materialize
from tillstar.runtime.tasks import compute_num_shards, sent_with_tasks

# Shared buyers discounted as noise per product pair; catch-all accounts alone produce this many.
CHANCE_BUYERS = 2
# Pseudo-count added to each product's buyer count to downweight rarely purchased products.
PRIOR_BUYERS = 20
# Weight of a product's share of all customers. Acts as a fallback and tie-breaker.
POPULARITY_WEIGHT = 0.1

# Each task scores one customer shard against one tile of the item-item vote matrix, in chunks.
CUSTOMERS_PER_SHARD = (5_000, 500_000)
VOTES_PER_TILE = 8_000_000
VOTES_PER_CHUNK = 200_000
CELLS_PER_CHUNK = 50_000
# Use a dense matrix when it needs at most this many cells per vote.
CELLS_PER_VOTE = 4

# Customer row indices (sorted), candidate row indices (sorted per customer), and scores.
_Candidates = tuple[np.ndarray, np.ndarray, np.ndarray]

_SCORES_SCHEMA = pa.schema(
    {"customer_id": pa.int64(), "product_id": pa.int64(), "score": pa.float64()}
)


def recommend(
    train_df: DataFrame, per_customer: int = 10, votes_per_tile: int = VOTES_PER_TILE
) -> DataFrame:
    """Return each customer's top unpurchased products, ranked by ``rec_rank``.

    Each purchased product (a voter) contributes a vote to every other product, weighted by the
    share of its buyers who bought both. Only products with a vote and the most popular fallback
    products need scoring, as no others could outrank them. Ties go to the smaller ``product_id``.
    """
    purchases_df = train_df.select("customer_id", "product_id").dropna()
    # The collected set is bounded by the catalogue size, however many rows a customer has.
    basket = sort_array(collect_set("product_id")).alias("owned")
    customers_df = materialize(
        purchases_df.groupBy("customer_id").agg(basket), "baskets"
    )
    purchases_df = customers_df.select(
        "customer_id", explode("owned").alias("product_id")
    )
    products_df = purchases_df.groupBy("product_id").agg(count("*").alias("n_buyers"))
    products_df = materialize(products_df, "buyers")
    n_customers = customers_df.count()

    candidates_df = products_df.join(
        _compute_vote_weights(purchases_df, products_df), "product_id", "left"
    ).select(
        "product_id",
        "voters",
        "weights",
        (col("n_buyers") * POPULARITY_WEIGHT / max(n_customers, 1)).alias("popularity"),
    )
    candidates_df = materialize(candidates_df, "candidates")
    (n_votes,) = candidates_df.agg(F.sum(zeroifnull(array_size("voters")) + 1)).first()
    n_tiles = math.ceil((n_votes or 1) / votes_per_tile)
    n_shards = compute_num_shards(
        train_df.sparkSession, n_customers, *CUSTOMERS_PER_SHARD
    )

    def group_by_block(df: DataFrame, shard: Column, tile: Column) -> GroupedData:
        keyed_df = df.withColumn("shard", shard.cast("int")).withColumn(
            "tile", tile.cast("int")
        )
        return keyed_df.repartition(n_shards * n_tiles, "shard", "tile").groupBy(
            "shard", "tile"
        )

    customer_blocks = group_by_block(
        _replicate_rows(customers_df, n_tiles),
        _hash_bucket("customer_id", n_shards),
        col("copy"),
    )
    product_blocks = group_by_block(
        _replicate_rows(candidates_df, n_shards),
        col("copy"),
        _hash_bucket("product_id", n_tiles),
    )
    block_top_n_df = customer_blocks.cogroup(product_blocks).applyInArrow(
        lambda shard, tile: _top_n_in_block(shard, tile, per_customer),
        "customer_id bigint, product_id bigint, score double",
    )
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
    return (
        block_top_n_df.withColumn("rec_rank", row_number().over(rank_window))
        .filter(col("rec_rank") <= per_customer)
        .select("customer_id", "rec_rank", "product_id")
    )


def _hash_bucket(key: str, n_buckets: int) -> Column:
    return pmod(xxhash64(key), lit(n_buckets))


def _replicate_rows(df: DataFrame, n_copies: int) -> DataFrame:
    return df.withColumn("copy", explode(sequence(lit(0), lit(n_copies - 1))))


def _compute_vote_weights(purchases_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Return each product's co-purchased products (``voters``) and their ``weights``."""
    pairs_df = count_cooccurrences(
        purchases_df, "customer_id", "product_id", at_least=CHANCE_BUYERS + 1
    )
    pairs_df = pairs_df.filter("item_a < item_b")
    symmetric_pairs = stack(lit(2), "item_a", "item_b", "item_b", "item_a")
    weight = (col("n_both") - CHANCE_BUYERS) / (col("n_buyers") + PRIOR_BUYERS)
    return (
        pairs_df.select(symmetric_pairs.alias("voter", "product_id"), "n_both")
        .join(products_df.withColumnRenamed("product_id", "voter"), "voter")
        .groupBy("product_id")
        .agg(collect_list(struct("voter", weight.alias("weight"))).alias("votes"))
        .selectExpr("product_id", "votes.voter as voters", "votes.weight as weights")
    )


@sent_with_tasks
def _top_n_in_block(customers: pa.Table, candidates: pa.Table, top_n: int) -> pa.Table:
    """Multiply the baskets by the vote matrix and keep each customer's ``top_n`` candidates."""
    if not candidates.num_rows or not customers.num_rows:
        return _SCORES_SCHEMA.empty_table()
    candidates = candidates.sort_by("product_id")
    popularity = candidates["popularity"].to_numpy()
    baskets = customers["owned"].combine_chunks()
    votes = _sort_votes_by_voter(candidates)

    # With a long purchase history, nearly all product pairs co-occur and the matrix is dense.
    is_dense = len(np.unique(votes[0])) * len(candidates) <= CELLS_PER_VOTE * len(
        votes[0]
    )
    score_candidates = _score_candidates_dense if is_dense else _score_candidates_sparse
    chunk_results = []
    for customer_idx, candidate_idx, scores in score_candidates(
        baskets, *votes, popularity, top_n
    ):
        order = np.lexsort((-scores, customer_idx))
        top_idx = order[
            np.arange(len(order)) - customer_idx.searchsorted(customer_idx) < top_n
        ]
        top_idx = top_idx[np.isfinite(scores[top_idx])]
        chunk_results.append(
            (customer_idx[top_idx], candidate_idx[top_idx], scores[top_idx])
        )
    customer_idx, candidate_idx, scores = map(np.concatenate, zip(*chunk_results))
    ids = customers["customer_id"].take(customer_idx), candidates["product_id"].take(
        candidate_idx
    )
    return pa.table([*ids, scores], schema=_SCORES_SCHEMA)


def _score_candidates_dense(
    baskets: pa.ListArray,
    voters: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    popularity: np.ndarray,
    top_n: int,
) -> Iterator[_Candidates]:
    """Sum the vote matrix rows of each basket. Products without votes map to a final zero row."""
    unique_voters, vote_rows = np.unique(voters, return_inverse=True)
    vote_matrix = np.zeros((len(unique_voters) + 1, len(popularity)))
    vote_matrix[vote_rows, targets[: len(voters)]] = weights[: len(voters)]
    items = baskets.flatten().to_numpy()
    basket_sizes = baskets.value_lengths().to_numpy()
    item_rows = np.where(
        np.isin(items, unique_voters),
        unique_voters.searchsorted(items),
        len(unique_voters),
    )
    starts = basket_sizes.cumsum() - basket_sizes
    chunk_size = max(CELLS_PER_CHUNK // len(popularity), 1)

    size_order = np.argsort(basket_sizes, kind="stable")
    for size_group in np.split(
        size_order, np.flatnonzero(np.diff(basket_sizes[size_order])) + 1
    ):
        for chunk_customers in np.split(
            size_group, range(chunk_size, len(size_group), chunk_size)
        ):
            basket_starts = starts[chunk_customers]
            scores = vote_matrix[item_rows[basket_starts]]
            for offset in range(1, basket_sizes[chunk_customers[0]]):
                scores += vote_matrix[item_rows[basket_starts + offset]]
            scores += popularity
            yield _select_top_scores(chunk_customers, scores, top_n)


def _score_candidates_sparse(
    baskets: pa.ListArray,
    voters: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    popularity: np.ndarray,
    top_n: int,
) -> Iterator[_Candidates]:
    """Sum one slice of votes per purchased product, plus one slice of fallbacks per customer."""
    n_candidates = len(popularity)
    items = baskets.flatten().to_numpy()
    basket_sizes = baskets.value_lengths().to_numpy()
    vote_starts = voters.searchsorted(items)
    n_fallbacks = np.minimum(basket_sizes + top_n, n_candidates)
    starts = np.insert(vote_starts, basket_sizes.cumsum(), len(voters))
    lengths = np.insert(
        voters.searchsorted(items, "right") - vote_starts,
        basket_sizes.cumsum(),
        n_fallbacks,
    )
    slice_customers = np.repeat(np.arange(len(baskets)), basket_sizes + 1)
    chunk_ids = (np.bincount(slice_customers, lengths).cumsum() // VOTES_PER_CHUNK)[
        slice_customers
    ]

    for slices in np.split(
        np.arange(len(slice_customers)), np.flatnonzero(np.diff(chunk_ids)) + 1
    ):
        n_votes = lengths[slices]
        chunk = np.arange(slice_customers[slices[0]], slice_customers[slices[-1]] + 1)
        vote_idx = np.arange(n_votes.sum()) + np.repeat(
            starts[slices] + n_votes - n_votes.cumsum(), n_votes
        )
        cells = (
            np.repeat(slice_customers[slices] - chunk[0], n_votes) * n_candidates
            + targets[vote_idx]
        )
        if len(chunk) * n_candidates <= CELLS_PER_VOTE * len(cells):
            sums = np.bincount(cells, weights[vote_idx], len(chunk) * n_candidates)
            yield _select_top_scores(
                chunk, sums.reshape(len(chunk), -1) + popularity, top_n
            )
        else:
            cells, vote_to_cell = np.unique(cells, return_inverse=True)
            row_idx, candidate_idx = np.divmod(cells, n_candidates)
            scores = (
                np.bincount(vote_to_cell, weights[vote_idx]) + popularity[candidate_idx]
            )
            yield chunk[row_idx], candidate_idx, scores


def _select_top_scores(
    customer_idx: np.ndarray, scores: np.ndarray, top_n: int
) -> _Candidates:
    """Select the ``top_n`` scores in each row, including ties, without a full sort."""
    kth = -min(max(top_n, 1), scores.shape[1])
    cells = np.flatnonzero(scores >= np.partition(scores, kth)[:, [kth]])
    row_idx, candidate_idx = np.divmod(cells, scores.shape[1])
    return customer_idx[row_idx], candidate_idx, scores.take(cells)


def _sort_votes_by_voter(
    candidates: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the voter, candidate row index and weight of each vote, sorted by voter.

    Each product gets a self-vote of ``-inf`` to exclude it for customers who already bought it.
    Fallbacks follow the votes: one zero-weight entry per candidate, by descending popularity.
    """
    voter_lists = candidates["voters"].combine_chunks()
    row_idx = np.arange(len(candidates))
    voters = np.append(voter_lists.flatten(), candidates["product_id"])
    targets = np.append(voter_lists.value_parent_indices(), row_idx)
    weights = candidates["weights"].combine_chunks().flatten()
    weights = np.append(weights, np.full(len(row_idx), -np.inf))
    order = np.argsort(voters)
    fallbacks = np.argsort(-candidates["popularity"].to_numpy(), kind="stable")
    return (
        voters[order],
        np.append(targets[order], fallbacks),
        np.append(weights[order], 0 * row_idx),
    )
