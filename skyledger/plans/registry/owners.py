"""Fuzzy name matching and co-ownership grouping for registered owners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.components import connected_components, with_component
from skyledger.operators.joins import skew_aware_join
from skyledger.operators.similarity import similar_pairs
from skyledger.session import materialize

OWNER_COLUMNS = ("name", *(f"other_names_{number}" for number in range(1, 6)))


def find_similar_names(master: DataFrame, max_edits: int) -> DataFrame:
    """Find name pairs in the same ZIP code within edit distance ``max_edits``, ignoring case."""
    pairs = similar_pairs(master, "zip_code", "name", max_edits, compared_as=F.upper)
    return pairs.toDF("zip_code", "name_a", "name_b", "edit_distance")


def build_co_owner_groups(master: DataFrame) -> DataFrame:
    """Return each owner's co-ownership group, with the group's owner and aircraft counts."""
    # Link each owner on a row to the alphabetically first one to avoid generating all pairs.
    holdings = materialize(
        master.select(
            F.explode(F.array_compact(F.array(*OWNER_COLUMNS))).alias("owner_name"),
            F.least(*OWNER_COLUMNS).alias("first_owner"),
            "mode_s_hex_code",
        )
    )
    components = connected_components(holdings.select("owner_name", "first_owner"))
    # Both lookups grow with the registry, so use sort-merge joins instead of broadcasting them.
    grouped = with_component(
        holdings, "owner_name", components.hint("merge"), "group_name"
    )
    group_sizes = grouped.groupBy("group_name").agg(
        F.count_distinct("owner_name").alias("group_size"),
        F.count_distinct("mode_s_hex_code").alias("group_aircraft"),
    )
    owners = grouped.select("owner_name", "group_name").distinct()
    owners_with_sizes = skew_aware_join(owners, group_sizes.hint("merge"), "group_name")
    return owners_with_sizes.select("owner_name", *group_sizes.columns)
