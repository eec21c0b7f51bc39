"""Test clustering of city name variants using synthetic misspellings."""

from tests.comparison import collect_row_counts
from tests.examples import create_df
from tillstar.warehouse.spellings import cluster_spellings


def test_single_edit_variants_cluster_transitively_at_any_string_length(spark):
    long_text = "titip di pos jaga " * 5_000
    clusters = {
        "Bandung": [" BANDUNG ", "Bandun", "Bandu", "Xandung", "Banndung"],
        "Br\u00e9bes": ["Bre\u0301bes", "Brebes"],
        "Medan": [],
        "Mdean": [],
        long_text + long_text: [long_text + "!" + long_text],
        long_text + "???" + long_text: [],
    }
    cities = [
        city
        for canonical, variants in clusters.items()
        for city in (canonical, canonical, *variants)
    ]
    result_df = cluster_spellings(
        create_df(spark, zip([*cities, None]), "city string"), "city"
    )
    assert set(
        collect_row_counts(result_df, "city", "canonical_city", "n_spellings")
    ) == {
        (city, canonical, len(variants) + 1)
        for canonical, variants in clusters.items()
        for city in (canonical, *variants)
    }
