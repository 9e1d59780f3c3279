"""Tests for the physical plan properties that determine whether a job scales to a large cluster."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from chargehouse.lake.reader import Lake
from chargehouse.operators.skew import join_skewed
from chargehouse.plans import charging, checking, geography, replaying
from chargehouse.plans.catalogue import PLANS
from chargehouse.warehouse.tables import DAILY_FACT
from tests.builders import make_date

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
READ_ONLY_PLANS = [
    name
    for name, plan in PLANS.items()
    if plan.__module__ != replaying.__name__
    and inspect.signature(plan).parameters.keys().isdisjoint(["output_dir", "database"])
]


@pytest.fixture
def explain(capsys):
    def get_plan_text(df, mode="formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan_text


@pytest.mark.parametrize(
    "plan",
    [
        charging.fleet_need_shares,
        charging.station_daily_totals,
        charging.session_starts,
        charging.station_saturation,
        geography.counter_evse_pairs,
        geography.counter_distance_rings,
        checking.check_sampling_gaps,
    ],
)
def test_plan_avoids_broadcasts_single_partitions_and_python_udfs(
    spark, small_data, settings, explain, plan
):
    settings(NO_BROADCAST_CONF)
    plan_text = explain(plan(spark, small_data))
    assert not re.search(
        "Broadcast|CartesianProduct|SinglePartition|Python|Pandas", plan_text
    )


def test_read_only_plans_coalesce_and_broadcast_only_bounded_data(
    spark, tiny_data, settings
):
    """Allow single-partition shuffles only for pre-reduced data, such as partial aggregates.

    Broadcasts are limited to literal rows or one row per segment.
    """
    settings(NO_BROADCAST_CONF)

    def find_violations(name: str) -> list[str]:
        plan_text = (
            PLANS[name](spark, tiny_data)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        single_partition = (
            r"Exchange SinglePartition.*\n(?!.*(?:partial_|functions=\[\]|LocalLimit))"
        )
        bounded_input = r"(?:Generate inline|HashAggregate\(keys=\[segment#\d+\])"
        broadcast = (
            rf"BroadcastExchange.*\n(?!(?:.*(?:Filter|Project).*\n)*.*{bounded_input})"
        )
        return re.findall(
            f"Cartesian|NestedLoop|Python|Pandas|{single_partition}|{broadcast}",
            plan_text,
        )

    with ThreadPoolExecutor(max_workers=4) as pool:
        violations = dict(
            zip(READ_ONLY_PLANS, pool.map(find_violations, READ_ONLY_PLANS))
        )
    assert {name: nodes for name, nodes in violations.items() if nodes} == {}


def test_canton_report_scans_four_status_columns_once(spark, small_data, explain):
    scans = re.findall(
        r"ReadSchema: struct<(.*stamp.*)>",
        explain(charging.canton_totals(spark, small_data)),
    )
    assert scans == ["seq:bigint,evse_id:string,evse_status:string,stamp:string"]


def test_filters_are_pushed_down_to_status_scan(spark, small_data, explain):
    peak_load_plan = explain(charging.canton_daily_peak_load(spark, small_data))
    assert re.search(r"PushedFilters:.*\(evse_status,Occupied\)", peak_load_plan)
    single_day_plan = explain(Lake(spark, small_data).status_log([make_date(3)]))
    assert re.search(
        r"PushedFilters:.*StringStartsWith\(stamp,20221103\)", single_day_plan
    )


def test_date_filter_prunes_daily_fact_partitions(spark, store, explain):
    store.write(
        DAILY_FACT,
        DAILY_FACT.of(spark, [("A", make_date(n), 1, 1, 1.0) for n in (1, 2)]),
    )
    single_day_df = store.read(DAILY_FACT).where(col("date") == make_date(2))
    assert re.search(r"PartitionFilters:.*2022-11-02", explain(single_day_df))


def test_top_stations_limit_is_applied_before_shuffle(spark, small_data, explain):
    plan_text = explain(charging.top_stations_per_canton(spark, small_data), "simple")
    assert re.search(r"WindowGroupLimit.*Partial", plan_text)


def test_skew_join_splits_hot_key_partition(spark, settings, explain):
    settings(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 50_000, 1, 8).withColumn(
        "key", when(col("id") % 20 == 0, col("id")).otherwise(1)
    )
    joined_df = join_skewed(skewed_df, skewed_df.groupBy("key").count(), "key").agg(
        F.sum(col("id") * col("count"))
    )
    joined_df.collect()
    assert "skew=true" in explain(joined_df, "simple")
