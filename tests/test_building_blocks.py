"""Each building block of the analyses, run on its own, matches its SQL statement."""

from __future__ import annotations

import pytest
from helpers import data_dir, duckdb_rows, rows_of

from crashlens.plans import building_blocks as B

BLOCKS = (
    "project", "derive_column", "rename_column", "filter_sql", "filter_equal", "filter_not_equal",
    "filter_range", "filter_in", "filter_not_in", "filter_null", "filter_boolean", "join_inner",
    "join_left_outer", "join_anti", "join_broadcast", "join_three_way", "join_semi", "group_count",
    "count_distinct", "group_count_distinct", "group_sum", "rank_global", "rank_partitioned",
    "rank_band", "top_per_group", "sort_desc", "top_k", "top_one", "frequent_values", "string_like",
    "cast_int", "add_columns", "csv_sink",
)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", BLOCKS)
def test_block_matches_sql(spark, name, scale):
    result = getattr(B, f"run_{name}")(spark, data_dir(scale))
    assert rows_of(result) == duckdb_rows(data_dir(scale), getattr(B, f"{name.upper()}_SQL"))


def test_sort_desc_orders_rows(spark):
    counts = [r.units for r in B.run_sort_desc(spark, data_dir("sf0.01")).collect()]
    assert counts == sorted(counts, reverse=True)
