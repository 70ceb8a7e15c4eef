"""Entity resolution: identify the registrations that belong to the same owner.

Names are compared by token, ignoring order and legal form. Registrations with the same normalised
name, street and ZIP code form one party. Two parties resolve to the same owner, directly or
transitively, if

* they have the same name and share a street, a ZIP code or an aircraft (e.g. after a move);
* they share the full address and their names differ only by a typo;
* one is missing its address or name, and the remaining field matches exactly one owner.

A shared name or address alone is therefore not a match, and relatives remain separate owners.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import match_key
from skyledger.operators.columns import with_pushdown_barrier
from skyledger.operators.components import connected_components, with_component
from skyledger.operators.joins import skew_aware_join
from skyledger.operators.similarity import similar_pairs
from skyledger.session import materialize

# Standard abbreviations for company legal forms and street suffixes.
LEGAL_FORMS = {
    "LIMITED LIABILITY COMPANY": "LLC",
    "L L C": "LLC",
    "INCORPORATED": "INC",
    "CORPORATION": "CORP",
    "COMPANY": "CO",
    "LIMITED": "LTD",
}
STREET_SUFFIXES = {
    "AVENUE": "AVE",
    "BOULEVARD": "BLVD",
    "DRIVE": "DR",
    "LANE": "LN",
    "ROAD": "RD",
    "STREET": "ST",
}

MAX_EDITS = 2
# Name length required per edit, so short names such as JON LEE and JAN LEE do not match.
CHARACTERS_PER_EDIT = 8
# In personal names up to this length, a substitution means a different name (MARK vs. MARY).
GIVEN_NAME_LETTERS = 7

_LEGAL_FORM = rf"(?<= )(?:{'|'.join(dict.fromkeys(LEGAL_FORMS.values()))})(?= |$)"


def resolve_owners(master: DataFrame) -> DataFrame:
    """Return each registration with its lineage and its owner's id, canonical name and fleet size.

    The owner columns are null if a record has no name and its address matches no unique owner.
    """
    normalised = with_pushdown_barrier(
        master, "written", match_key(F.col("name"), LEGAL_FORMS)
    )
    tokens = F.array_remove(
        F.split(F.regexp_replace("written", _LEGAL_FORM, ""), " "), ""
    )
    keyed = with_pushdown_barrier(normalised, "words", tokens).withColumns(
        {
            "name_key": F.array_join(F.array_sort("words"), " "),
            "spelling": F.array_join("words", " "),
            "is_company": F.col("written").rlike(_LEGAL_FORM),
            "street_key": match_key(F.col("street"), STREET_SUFFIXES),
            "zip_key": F.regexp_replace("zip_code", r"^(\d{5})-?\d{4}$", "$1"),
        }
    )
    source_columns = [
        "filename",
        "line_number",
        "n_number",
        "mode_s_hex_code",
        "name",
        "street",
        "zip_code",
    ]
    keys = ["name_key", "street_key", "zip_key"]
    party_id = F.md5(F.to_json(F.struct(*keys))).alias("party")
    records = materialize(
        keyed.select(*source_columns, *keys, "spelling", "is_company", party_id)
    )
    parties = materialize(
        records.groupBy("party", *keys)
        .agg(
            F.min("spelling").alias("spelling"),
            F.bool_or("is_company").alias("is_company"),
        )
        .withColumn("address", F.concat("zip_key", F.lit(" "), "street_key"))
    )
    resolved = materialize(
        skew_aware_join(records, _assign_owner_ids(parties, records), "party", "left")
    )
    profiles = _build_owner_profiles(resolved.filter(F.col("owner_id").isNotNull()))
    return skew_aware_join(resolved, profiles, "owner_id", "left").select(
        *source_columns, *profiles.columns
    )


def _assign_owner_ids(parties: DataFrame, records: DataFrame) -> DataFrame:
    """Map each ``party`` to an ``owner_id``: the smallest party id in the owner's component."""
    named_parties = parties.filter(F.col("name_key").isNotNull())
    has_address = F.coalesce("street_key", "zip_key").isNotNull()
    edges = _link_exact_names(records.filter(has_address)).union(
        _link_fuzzy_names(named_parties)
    )
    owners = with_component(
        named_parties, "party", connected_components(edges), "owner_id"
    )

    with_address = owners.filter(has_address)
    missing_address = _match_incomplete_parties(
        owners.filter(~has_address), with_address, "name_key", F.col("owner_id")
    )
    missing_name = _match_incomplete_parties(
        parties.filter(F.col("name_key").isNull()), with_address, "address", F.lit(None)
    )
    return (
        with_address.select("party", "owner_id")
        .union(missing_address)
        .union(missing_name)
    )


def _link_exact_names(records: DataFrame) -> DataFrame:
    """Link each party to the smallest party id sharing its name and an attribute, avoiding all pairs."""
    attributes = F.posexplode(F.array("n_number", "street_key", "zip_key")).alias(
        "kind", "fact"
    )
    party_attributes = (
        records.select("party", "name_key", attributes).dropna().distinct()
    )
    join_keys = ["name_key", "kind", "fact"]
    min_party_ids = party_attributes.groupBy(*join_keys).agg(
        F.min("party").alias("first")
    )
    return skew_aware_join(party_attributes, min_party_ids, join_keys).select(
        "party", "first"
    )


def _link_fuzzy_names(named_parties: DataFrame) -> DataFrame:
    """Link parties with similar names at the same address.

    Both the original and sorted token orders are compared, since a typo can change the sort order.
    """
    name_forms = F.explode(F.array_distinct(F.array("name_key", "spelling"))).alias(
        "form"
    )
    candidates = named_parties.select("address", name_forms, "party", "is_company")
    pairs = similar_pairs(candidates, "address", "form", MAX_EDITS)
    for side in "ab":
        side_candidates = candidates.toDF(
            "address", f"text_{side}", side, f"is_company_{side}"
        )
        pairs = pairs.join(side_candidates, ["address", f"text_{side}"])
    return pairs.filter(_is_typo(F.col("text_a"), F.col("text_b"))).select("a", "b")


def _is_typo(a: Column, b: Column) -> Column:
    """Check whether two names differ only by a likely typo.

    Different digits, initials or given names indicate shell companies or relatives, not typos.
    """
    only_a, only_b = (
        F.array_except(F.split(x, " "), F.split(y, " ")) for x, y in ((a, b), (b, a))
    )

    def has_initial(tokens: Column) -> Column:
        return F.exists(tokens, lambda token: F.length(token) == 1)

    def is_different_name(x: Column, y: Column) -> Column:
        letters_differ = F.array_sort(F.split(x, "")) != F.array_sort(F.split(y, ""))
        return (
            (F.length(x) == F.length(y))
            & (F.length(x) <= GIVEN_NAME_LETTERS)
            & letters_differ
        )

    given_names_differ = F.exists(
        only_a, lambda x: F.exists(only_b, lambda y: is_different_name(x, y))
    )
    return (
        (F.col("edits") * CHARACTERS_PER_EDIT <= F.greatest(F.length(a), F.length(b)))
        & (F.regexp_replace(a, r"\D", "") == F.regexp_replace(b, r"\D", ""))
        & ~(has_initial(only_a) & has_initial(only_b))
        & (F.col("is_company_a") | F.col("is_company_b") | ~given_names_differ)
    )


def _match_incomplete_parties(
    incomplete: DataFrame, candidates: DataFrame, join_key: str, fallback: Column
) -> DataFrame:
    """Assign each incomplete party the unique owner matching on ``join_key``, or ``fallback``.

    Incomplete parties never cause two owners to be merged.
    """
    unique_owners = (
        candidates.groupBy(join_key)
        .agg(F.min("owner_id").alias("sole"), F.max("owner_id").alias("last"))
        .filter(F.col("sole") == F.col("last"))
    )
    matched = skew_aware_join(incomplete, unique_owners, join_key, "left")
    return matched.select("party", F.coalesce("sole", fallback).alias("owner_id"))


def _build_owner_profiles(resolved: DataFrame) -> DataFrame:
    """Return each owner's most frequent name spelling and fleet size."""
    spellings = (
        resolved.filter(F.col("name").isNotNull()).groupBy("owner_id", "name").count()
    )
    names = spellings.groupBy("owner_id").agg(
        F.min(F.struct(-F.col("count"), "name"))["name"].alias("owner_name"),
        F.count("*").alias("owner_spellings"),
    )
    fleets = resolved.groupBy("owner_id").agg(
        F.count("*").alias("owner_records"),
        F.count_distinct(F.upper("mode_s_hex_code")).alias("owner_aircraft"),
    )
    return names.join(fleets, "owner_id")
