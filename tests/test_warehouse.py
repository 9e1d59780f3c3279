import pytest
from chargehouse.lake import tables as lake_tables
from chargehouse.operators.screening import filter_accepted, count_reject_reasons
from chargehouse.warehouse import dimensions, incremental, tables
from tests.builders import make_df, make_status_rows
from tests.comparing import assert_rows_equal
from tests.faults import InjectedFailure, FaultInjectingStore

MART_TABLES = [
    "daily_fact",
    "evses",
    "locations",
    "cars",
    "plants",
    "counters",
    "traffic",
]


def test_tables_are_in_dependency_order():
    for index, table in enumerate(tables.ALL_TABLES):
        assert set(table.parents) <= set(tables.ALL_TABLES[:index])


def test_backfill_preserves_surrogate_keys_and_adds_each_pair_once(spark):
    postal_codes_df = dimensions.build_postal_codes(
        make_df(spark, lake_tables.ZIP_CODES, [(8000, "ZH"), (1000, "VD")])
    )
    plant_rows = [
        (5082, "AG"),
        (5082, "AG"),
        (5082, "ag"),
        (500, "FL"),
        (8000, "AG"),
        (None, "AG"),
        (1, None),
    ]
    plants_df = make_df(spark, "post_code int, canton string", plant_rows)
    backfilled_df = dimensions.backfill_postal_codes(postal_codes_df, plants_df)
    expected = [
        (1, 1000, "VD", False),
        (2, 8000, "ZH", False),
        (3, 500, "FL", True),
        (4, 5082, "AG", True),
        (5, 5082, "ag", True),
    ]
    assert_rows_equal(backfilled_df, expected)
    assert_rows_equal(
        dimensions.backfill_postal_codes(backfilled_df, plants_df), expected
    )


def test_active_only_excludes_inactive_counters(spark):
    rows = [
        {"nr": 1, "site_status": "in Betrieb"},
        {"nr": 2},
        {"nr": 3, "type_measuring_point": "nur Online"},
    ]
    sites_df = make_df(spark, lake_tables.COUNTER_SITES, rows)
    for active_only, expected_ids in [(False, [(1,), (2,)]), (True, [(1,)])]:
        counters_df = filter_accepted(dimensions.counters(sites_df, active_only))
        assert_rows_equal(counters_df.select("nr_measuring_point"), expected_ids)


def test_failed_register_upsert_preserves_previous_version(spark, store):
    def make_register_df(**power_by_evse):
        rows = [
            {"evse_id": evse_id, "postal_code": "8000", "power_kw": kw}
            for evse_id, kw in power_by_evse.items()
        ]
        return make_df(spark, lake_tables.EVSE_REGISTER, rows)

    def read_evses():
        return store.read(tables.EVSES).select("evse_id", "power")

    store.write(
        tables.POSTAL_CODES, tables.POSTAL_CODES.of(spark, [(1, 8000, "ZH", False)])
    )
    incremental.upsert_register(
        make_register_df(kept=11.0, changed=11.0, gone=11.0), store
    )
    new_snapshot_df = make_register_df(kept=11.9, changed=22.0, new=None)
    with pytest.raises(InjectedFailure):
        incremental.upsert_register(
            new_snapshot_df, FaultInjectingStore(store, tables.EVSES)
        )
    assert_rows_equal(read_evses(), [("kept", 11), ("changed", 11), ("gone", 11)])

    actions_df = incremental.upsert_register(new_snapshot_df, store).select(
        "evse_id", "merge_action"
    )
    assert_rows_equal(
        actions_df,
        [
            ("kept", "unchanged"),
            ("changed", "updated"),
            ("gone", "deleted"),
            ("new", "inserted"),
        ],
    )
    assert_rows_equal(read_evses(), [("kept", 11), ("changed", 22), ("new", None)])
    rerun_df = incremental.upsert_register(new_snapshot_df, store)
    assert_rows_equal(rerun_df.select("merge_action").distinct(), [("unchanged",)])
