"""Test that operators that minimize shuffles match their unoptimized equivalents."""

from shelfcast.operators import cleaning, enrichment, joins
from shelfcast.session import session_settings
from tests.tables import day, collect_sorted_rows


def test_deduplicates_arbitrary_ids_even_when_bitmap_is_saturated(spark, monkeypatch):
    ids = [None, -(2**63), 2**63 - 1, *range(-70, 70), *range(0, 2**60, 2**54)]
    rows = [
        (row_id, copy_index % 3 // 2)
        for i, row_id in enumerate(ids)
        for copy_index in range(1 + i * i % 7 // 2)
    ]
    input_df = spark.createDataFrame(
        [*rows, (None, 0), (700, 0), (700, 0)], "id long, value int"
    )
    for n_words in (2**20, 1):
        monkeypatch.setattr(joins, "_SIEVE_WORDS", n_words)
        assert collect_sorted_rows(
            cleaning.deduplicate_rows(input_df)
        ) == collect_sorted_rows(input_df.distinct())


def test_join_transactions_avoids_sort_merge_join(spark, capsys):
    date = day("2024-01-01")
    transaction_rows = [(1, 5), (1, 5), (1, 2), (2, None), (64, 9), (-1, 4), (None, 8)]
    transactions_df = spark.createDataFrame(
        [(date, *row) for row in transaction_rows],
        "date date, store_nbr long, transactions long",
    )
    expected = [(None, 0), (-1, 4), (1, 7), (1, 7), (2, 0), (3, 0), (64, 9), (900, 0)]
    sales_df = spark.createDataFrame(
        [(date, row[0]) for row in expected], "date date, store_nbr long"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = enrichment.join_transactions(sales_df, transactions_df)
        joined_df.explain()
        assert collect_sorted_rows(joined_df, "store_nbr", "transactions") == expected
    assert "SortMergeJoin" not in capsys.readouterr().out
