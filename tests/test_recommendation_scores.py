import numpy as np
import pyarrow as pa
import pytest

from tillstar.models.recommendations import _top_n_in_block

N_CUSTOMERS, N_PRODUCTS, N_BEST = 300, 400, 10


@pytest.mark.parametrize("linked_share", [0.002, 0.1, 1.0])
def test_top_n_avoids_full_sort(monkeypatch, linked_share):
    rng = np.random.default_rng(3)
    is_linked = rng.random((N_PRODUCTS, N_PRODUCTS)) < linked_share
    np.fill_diagonal(is_linked, False)
    # Multiples of 1/8 sum exactly in floating point and produce many ties.
    weights = rng.integers(1, 9, is_linked.shape) / 8 * is_linked
    popularity = rng.integers(1, 9, N_PRODUCTS) / 8
    basket_sizes = [*rng.integers(1, 9, N_CUSTOMERS - 2), N_PRODUCTS - 3, N_PRODUCTS]
    baskets = [
        np.sort(rng.choice(N_PRODUCTS, size, replace=False)) for size in basket_sizes
    ]
    expected = []
    for customer_id, purchased in enumerate(baskets):
        scores = weights[:, purchased].sum(axis=1) + popularity
        ranked = np.argsort(-scores, kind="stable")
        expected += [
            (customer_id, p, scores[p])
            for p in ranked[~np.isin(ranked, purchased)][:N_BEST]
        ]

    customers = pa.table({"customer_id": np.arange(N_CUSTOMERS), "owned": baskets})
    candidates = pa.table(
        {
            "product_id": np.arange(N_PRODUCTS),
            "voters": [np.flatnonzero(row) for row in weights],
            "weights": [row[row > 0] for row in weights],
            "popularity": popularity,
        }
    )
    sort_sizes, original_lexsort = [], np.lexsort
    monkeypatch.setattr(
        np,
        "lexsort",
        lambda keys: sort_sizes.append(len(keys[0])) or original_lexsort(keys),
    )
    actual = _top_n_in_block(customers, candidates, N_BEST)
    assert sorted(zip(*actual.to_pydict().values()), key=lambda row: row[0]) == expected
    assert sum(sort_sizes) < 3 * N_BEST * N_CUSTOMERS
