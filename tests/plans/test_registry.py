"""All owners and addresses in this module are synthetic test data."""

import random
from collections import Counter, defaultdict
from datetime import date
from math import comb

import pytest

from skyledger.plans.registry import owners, queries, tables
from skyledger.plans.registry.current import CurrentRegistrations
from skyledger.plans.registry.history import RegistrationHistory
from skyledger.plans.registry.resolution import resolve_owners
from skyledger.sources.outcomes import filter_rejected
from skyledger.sources.stage import Stage
from tests.builders import (
    collect_row_counts,
    make_csv_line,
    get_executed_plan,
    make_df,
    lines,
    make_registry_df,
    collect_rows,
    write_file,
)
from tests.comparison import data_dir


def test_load_overwrites_table_and_quarantines_invalid_lines(spark, tmp_path):
    write_file(
        tmp_path / "in", "a.txt.gz", "﻿CODE\n00401 ,MAKER ,M,1,0230.5,\n\nX,,,many\n"
    )
    table = tables.registry_table(spark, str(tmp_path / "engine"))
    for text in ("CODE\nan earlier snapshot\n", "CODE\nshort\n", "CODE\nshort\n"):
        write_file(tmp_path / "in", "b.txt.gz", text)
        loaded_df = tables.load("engine", Stage(spark, str(tmp_path / "in")), table)

    assert collect_row_counts(loaded_df) == {
        ("00401", "MAKER", "M", 1, 231, None): 1,
        ("short", *[None] * 5): 1,
    }
    quarantined_rows = collect_rows(
        filter_rejected(table.read()), "filename", "line_number", "line_text"
    )
    assert quarantined_rows == [("a.txt.gz", 4, "X,,,many")]
    assert table.version == 2


def test_merge_keeps_latest_full_row_and_is_idempotent(spark, tmp_path):
    def make_master_df(*rows):
        fields = ("n_number", "last_action_date", "name")
        return make_registry_df(
            spark, "master", [dict(zip(fields, row)) for row in rows]
        )

    current = CurrentRegistrations(spark, str(tmp_path))
    current.start(
        make_master_df(
            ("1", 20200101, "A"), ("1", None, "B"), ("2", 20200101, "C"), (None,)
        )
    )
    for _ in range(2):
        current.merge(
            make_master_df(
                ("2", 20210101, None), ("3", 20210101, "D"), ("3", 20210101, "E")
            )
        )
        assert collect_row_counts(
            current.read(), "n_number", "name", "merge_action"
        ) == Counter(
            [("1", "A", "unchanged"), ("2", None, "updated"), ("3", "E", "inserted")]
        )


def test_backdated_filing_turns_renewal_into_new_version(spark, tmp_path):
    def make_classified_df(*rows):
        fields = ("n_number", "last_action_date", "name")
        csv_lines = [make_csv_line("master", **dict(zip(fields, row))) for row in rows]
        return tables.classify_lines("master", lines(spark, ["header", *csv_lines]))

    history = RegistrationHistory(spark, str(tmp_path))
    master_rows = [
        ("1", 20200101, "A"),
        ("1", 20200301, "A"),
        ("2", 20200101),
        ("3", 20200101, "OLD"),
    ]
    history.merge(
        make_classified_df(*master_rows, ("4", None, "UNDATED")), are_filings=False
    )
    filings = [
        ("3", 20200101, "NEW"),
        ("1", 20200201, "B"),
        ("2", 20210101),
        ("5", "someday"),
    ]
    for _ in range(2):
        history.merge(make_classified_df(*filings), are_filings=True)
    january, february, march = (date(2020, month, 1) for month in (1, 2, 3))
    assert collect_row_counts(history.read().drop("street", "zip_code")) == Counter(
        [
            ("1", january, february, "A"),
            ("1", february, march, "B"),
            ("1", march, None, "A"),
        ]
        + [("2", january, None, None), ("3", january, None, "NEW")]
    )
    assert collect_rows(history.quarantine(), "line_number") == [(5,)]


def test_owners_are_linked_only_by_shared_record(spark):
    master_rows = [
        {"name": "C", "other_names_3": "B", "mode_s_hex_code": "H1"},
        {"other_names_1": "B", "other_names_5": "A", "mode_s_hex_code": "H2"},
        {"name": "RESOLD TO", "mode_s_hex_code": "H1"},
        {"name": "NO HEX"},
        {"mode_s_hex_code": "H3"},
    ]
    assert collect_row_counts(
        owners.build_co_owner_groups(make_registry_df(spark, "master", master_rows))
    ) == Counter(
        [*((name, "A", 3, 2) for name in "ABC")]
        + [("RESOLD TO", "RESOLD TO", 1, 1), ("NO HEX", "NO HEX", 1, 0)]
    )


GROUND_TRUTH_OWNERS = [
    [
        ("BLUE HERON AIR CARGO INC", "1 FIELD RD", "11111"),
        ("BLUE HERON AIR CARGO INC", "1 FIELD RD", "11111"),
        ("Blue Héron Air  Cargo Incorporated.", "1 Field Road", "11111-2222"),
        ("BLUE HREON AIR CARGO INC", "1 FIELD RD", "11111"),
        ("BLUE HERON AIR CARGO INC", "9 NEW OFFICE AVE", "99999"),
        (None, "9 NEW OFFICE AVE", "99999"),
    ],
    [("BLUE HERON AIR CARGO INC", "8 OTHER COAST RD", "88888")],
    [("HENDERSON MARK A", "1 HOME ST", "10101")],
    [("HENDERSON MARY B", "1 HOME ST", "10101")],
    [("HENDERSON MARY A", "1 HOME ST", "10101")],
    [("QUILL MARA J", "1 HOME ST", "10101"), ("MARA J QUILL", "1 HOME ST", "10101")],
    [
        ("ACME AIR CARGO", "1 HOME ST", "10101"),
        ("ACME AIR CARGO INC", "1 HOME ST", "10101"),
    ],
    [("QUILL MARA", "2 ELM LN", "22222"), ("QUILL MARA", "7 OAK LN", "22222")],
    [("QUILL MARA", "3 FAR AWAY RD", "33333"), ("QUILL MARA", "3 FAR AWAY RD", None)],
    [("QUILL MARA", None, None)],
    [("TARN ODILE", "4 HILL RD", "44444"), ("TARN ODILE", None, None)],
    [("LEE JON", "5 TWIN ST", "55555")],
    [("LEE JAN", "5 TWIN ST", "55555")],
    [("N123 AVIATION HOLDINGS LLC", "6 AGENT AVE", "66666")],
    [("N124 AVIATION HOLDINGS LLC", "6 AGENT AVE", "66666")],
    [(None, "6 AGENT AVE", "66666")],
]


def test_entity_resolution_matches_ground_truth(spark):
    records = [row for owner in GROUND_TRUTH_OWNERS for row in owner]
    master_rows = [
        dict(zip(("name", "street", "zip_code"), row), mode_s_hex_code=f"H{max(n, 1)}")
        for n, row in enumerate(records)
    ]
    # The company changed address; a shared N-number links its old and new records.
    master_rows[0]["n_number"] = master_rows[4]["n_number"] = "1MOVED"
    resolved_rows = sorted(
        resolve_owners(make_registry_df(spark, "master", master_rows)).collect()
    )
    records_by_owner = defaultdict(list)
    for row in resolved_rows:
        records_by_owner[row.owner_id].append((row.name, row.street, row.zip_code))

    assert list(records_by_owner.values()) == GROUND_TRUTH_OWNERS
    assert resolved_rows[-1].owner_id is None
    assert resolved_rows[5][-4:] == ("BLUE HERON AIR CARGO INC", 3, 6, 5)


def generate_synthetic_registry(rng):
    """Yield (true owner ID, record) pairs for households and companies.

    Records include typos, address changes, distinct owners with the same name, and relatives.
    """

    def random_word(num_syllables):
        return "".join(map(rng.choice, ["BDFKLMNRSTV", "AEIOU"] * num_syllables))

    def random_address():
        street = f"{rng.randrange(999)} {random_word(3)} RD"
        return {"street": street, "zip_code": rng.randrange(400)}

    agent_address = random_address()
    for owner_id in range(600):
        is_company = owner_id % 2
        surname = random_word(4)
        given_name = random_word(3)
        name = (
            f"{surname} AIR {given_name} INC"
            if is_company
            else f"{surname} {given_name} A"
        )
        base_record = {"name": name, "n_number": f"{owner_id}X"} | (
            agent_address if owner_id % 25 == 0 else random_address()
        )
        typo_pos = rng.randrange(1, 7)
        second_record = base_record | {"n_number": f"{owner_id}Y"}
        variants = [
            (owner_id, base_record | random_address()),
            (
                owner_id,
                second_record | {"name": name[:typo_pos] + name[typo_pos + 1 :]},
            ),
            (
                owner_id,
                second_record
                | {
                    "name": name[:typo_pos]
                    + name[typo_pos + 1]
                    + name[typo_pos]
                    + name[typo_pos + 2 :]
                },
            ),
            (
                owner_id,
                second_record
                | {
                    "name": (
                        name[:-3] + "L.L.C."
                        if is_company
                        else f"{given_name} A {surname}"
                    )
                },
            ),
            (owner_id, second_record | {"street": None}),
            (
                (owner_id, "namesake"),
                base_record | random_address() | {"n_number": f"{owner_id}Z"},
            ),
            (
                (owner_id, "relative"),
                second_record | {"name": f"{surname} {given_name[:-1]}Y B"},
            ),
            (
                (owner_id, "buyer"),
                base_record
                | random_address()
                | {"name": f"{random_word(4)} {random_word(2)}"},
            ),
        ]
        yield from [(owner_id, base_record), *rng.sample(variants, 3)]


def test_pairwise_precision_and_recall_on_synthetic_registry(spark):
    true_labels, master_rows = zip(*generate_synthetic_registry(random.Random(4)))
    resolved_df = resolve_owners(
        make_registry_df(spark, "master", list(master_rows))
    ).orderBy("line_number")
    predicted_labels = collect_rows(resolved_df, "owner_id")

    def count_pairs(labels):
        return sum(comb(count, 2) for count in Counter(labels).values())

    true_positives = count_pairs(zip(true_labels, predicted_labels))
    assert (
        true_positives / count_pairs(predicted_labels) >= 0.98
        and true_positives / count_pairs(true_labels) >= 0.95
    )


def test_entity_resolution_preserves_records_and_merges_misspelled_owners(spark):
    input_dir = data_dir("sf0.01")
    resolved_df = queries.owner_entity_resolution(spark, input_dir)
    lineage_cols = ("filename", "line_number")
    assert collect_row_counts(resolved_df, *lineage_cols) == collect_row_counts(
        queries.read_master(spark, input_dir), *lineage_cols
    )

    owner_id_lookup = {
        row[:2]: row[2]
        for row in collect_rows(resolved_df, "zip_code", "name", "owner_id")
    }
    near_matches = collect_rows(queries.owner_name_near_matches(spark, input_dir))
    assert all(
        owner_id_lookup[zip_code, a] == owner_id_lookup[zip_code, b]
        for zip_code, a, b, _ in near_matches
    )


def test_owner_groups_plan_has_no_broadcast(spark):
    assert "Broadcast" not in get_executed_plan(
        queries.owner_groups(spark, data_dir("sf0.001"))
    )
