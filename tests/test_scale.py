"""Test that data skew from hot vessel keys or heavy duplication does not overload a single task."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    explode,
    floor,
    input_file_name,
    lit,
    sequence,
    sin,
    spark_partition_id,
    timestamp_seconds,
)

from searoom.jobs.analysis import analyse
from searoom.operators import cleaning, kernels, proximity, receptions, spatial, tracks
from searoom.operators.cleaning import clean_tracks
from searoom.operators.graphs import connected_components
from searoom.operators.joins import prepare_skew_join
from searoom.operators.ranking import split_hot_keys
from searoom.operators.untangle import split_shared_ids
from searoom.plans import areas_sql, stages, tracks_sql, vessels_sql
from searoom.plans.catalogue import QUERIES
from searoom.sources.tables import load, table_path
from tests.comparison import assert_same_rows, run_sql
from tests.hot_keys import simulate_large_tables, max_task_row_fraction
from tests.made_up import collect_sorted_column, ping, create_pings_df


def capture_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_snapshots_shuffle_pings_and_slice_summaries_twice_each(
    spark, sample_dir, capsys
):
    plan = capture_plan(stages.snapshots(spark, sample_dir), capsys)
    shuffle_keys = re.findall(r"hashpartitioning\((.*), \d+\)", plan)
    assert len(shuffle_keys) == 4
    assert sum("," not in key for key in shuffle_keys) == 1


def test_single_sort_follows_slice_shuffle(spark, sample_dir, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stages.clean(spark, sample_dir).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    post_shuffle_plan, _ = capsys.readouterr().out.split("REPARTITION_BY_COL")
    assert (
        "SortMergeJoin" in post_shuffle_plan and post_shuffle_plan.count("Sort [") == 1
    )


def test_analysis_scans_pings_twice(spark, sample_dir, monkeypatch, capsys):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args):
        writer._df.explain("formatted")
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    analyse(spark, table_path(sample_dir, "pings"))
    assert len(re.findall(r"Location: .*pings.parquet", capsys.readouterr().out)) == 2


def test_ping_shuffle_keys_exclude_geofence_id(spark, sample_dir, capsys):
    plan = capture_plan(
        QUERIES["closest_encounter_per_geofence"](spark, sample_dir), capsys
    )
    shuffle_keys = re.findall(r"hashpartitioning\((.*), \d+\)", plan)
    ping_keys = [key for key in shuffle_keys if "time" in key and "block" not in key]
    assert len(ping_keys) == 2 and not any("geofence_id" in key for key in ping_keys)


def test_skewed_geofence_pings_are_deduplicated_before_shuffle(
    spark, odd_dir, monkeypatch, capsys
):
    monkeypatch.setattr(cleaning, "FLOOD_ROWS", 5)
    result_df = QUERIES["closest_encounter_per_geofence"](spark, odd_dir)
    assert "hashpartitioning(timestamp" in capture_plan(result_df, capsys)
    assert_same_rows(
        result_df.toArrow(), run_sql(areas_sql.CLOSEST_ENCOUNTER_PER_GEOFENCE, odd_dir)
    )


def test_only_hot_keys_are_split_into_ordered_parts(spark):
    df = spark.range(1000).select("id", (col("id") < 990).alias("hot"))
    parts = dict(
        split_hot_keys(df, ["hot"], ["id"], max_rows=100).select("id", "part").collect()
    )
    assert parts == {
        row_id: row_id // 100 if row_id < 990 else 0 for row_id in range(1000)
    }


def test_hot_key_is_split_when_joined_to_its_aggregate(spark):
    df = spark.range(60_000).selectExpr("id", "greatest(id, 20000) AS key")
    counts_df = df.groupBy("key").count()
    with simulate_large_tables(spark):
        baseline_df, split_df = (
            df.join(right_df, "key").filter("id + count > 0")
            for right_df in (counts_df, prepare_skew_join(counts_df, "key"))
        )
        assert (
            max_task_row_fraction(split_df) < 1 / 4
            and max_task_row_fraction(baseline_df) > 1 / 3
        )
        assert_same_rows(split_df.toArrow(), baseline_df.toArrow())


def test_giant_component_is_labelled_across_tasks(spark):
    star_edges_df = spark.range(1, 20_000).selectExpr("0L AS source", "id AS target")
    with simulate_large_tables(spark):
        labels_df = connected_components(star_edges_df, task_edges=100).filter(
            "node + component >= 0"
        )
        assert max_task_row_fraction(labels_df) < 1 / 2


def test_transmitter_assignment_for_single_mmsi_is_distributed_across_tasks(spark):
    pings_df = create_pings_df(spark, [ping(1, 600 * step) for step in range(3000)])
    with simulate_large_tables(spark):
        assert (
            max_task_row_fraction(split_shared_ids(pings_df), input_file_name()) < 1 / 2
        )


def test_colocated_vessel_pairs_are_counted_without_materialising_them(spark):
    colocated_df = spark.range(200_000).select(
        col("id").alias("mmsi"),
        *[
            lit(0).alias(name)
            for name in (*proximity.CELL_KEY, "latitude", "longitude")
        ],
    )
    for counts_df in (
        proximity.find_shared_cells(colocated_df),
        proximity.count_box_pairs(colocated_df),
    ):
        assert collect_sorted_column(counts_df, "n_pairs") == [200_000 * 199_999 // 2]


def test_cleaning_prunes_unused_columns(spark, sample_dir, capsys):
    scans = re.findall(
        r"ReadSchema: (.*)", capture_plan(stages.clean(spark, sample_dir), capsys)
    )
    scanned_cols = {name for scan in scans for name in re.findall(r"(\w+):", scan)}
    assert "sog" in scanned_cols and not scanned_cols & {
        "name",
        "cog",
        "heading",
        "received_at",
    }


@pytest.mark.parametrize(
    "name", ["fill_vessel_identity", "shared_id_days", "step_kinematics"]
)
def test_repeated_ping_reads_reuse_shuffle_exchange(spark, sample_dir, capsys, name):
    result_df = QUERIES[name](spark, sample_dir)
    result_df.toArrow()
    assert "ReusedExchange" in capture_plan(result_df, capsys)


def test_fill_vessel_identity_bounds_rows_per_task(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(receptions, "TASK_ROWS", 1000)
    assert (
        max_task_row_fraction(QUERIES["fill_vessel_identity"](spark, sample_dir))
        < 1 / 12
    )


def test_fill_vessel_identity_matches_sql_on_skewed_data(
    spark, odd_dir, monkeypatch, capsys
):
    monkeypatch.setattr(receptions, "FLOOD_ROWS", 5)
    filled_df = QUERIES["fill_vessel_identity"](spark, odd_dir)
    assert "hashpartitioning(timestamp" in capture_plan(filled_df, capsys)
    assert_same_rows(
        filled_df.toArrow(), run_sql(vessels_sql.FILL_VESSEL_IDENTITY, odd_dir)
    )


def test_single_vessel_cleaning_is_distributed_across_tasks(spark):
    pings_df = spark.range(400_000).select(
        lit(1).alias("mmsi"),
        timestamp_seconds(col("id") * 7).alias("timestamp"),
        (sin("id") * 1e-4).alias("latitude"),
        (cos("id") * 1e-4).alias("longitude"),
        lit(8.0).alias("sog"),
        lit("Under way").alias("navigational_status"),
    )
    partition_sizes = dict(
        clean_tracks(pings_df).groupBy(spark_partition_id()).count().collect()
    ).values()
    assert sum(partition_sizes) == 400_000 and max(partition_sizes) < 400_000 / 3


@pytest.fixture
def crowded_cell(spark):
    """Yield colocated pings, with AQE coalescing off so small shuffles keep all partitions."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield create_pings_df(spark, [ping(mmsi, 0) for mmsi in range(300)])
    spark.conf.unset(config_key)


def test_single_cell_pair_generation_is_distributed_across_tasks(crowded_cell):
    pairs_df = spatial.find_pairs_in_cells(crowded_cell, ["timestamp"], block_points=20)
    partition_sizes = dict(
        pairs_df.groupBy(spark_partition_id()).count().collect()
    ).values()
    assert (
        sum(partition_sizes) == 300 * 299 / 2
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_minimum_distance_prunes_colocated_vessel_pairs(crowded_cell):
    assert spatial.find_pairs_in_cells(
        crowded_cell, ["timestamp"], min_nm=0.01, block_points=20
    ).isEmpty()


def test_heavily_duplicated_pings_are_preserved_and_distributed_across_tasks(spark):
    n_copies = 12 * tracks.COPIES_PER_BATCH + 1
    distinct_df = create_pings_df(
        spark, [ping(1, -5, heading=1), ping(1, 0, heading=n_copies), ping(1, 7)]
    )
    copy_index = explode(sequence(lit(1), coalesce("heading", lit(1))))
    steps_df = tracks.step_kinematics(distinct_df.select("*", copy_index))
    counts = steps_df.groupBy("delta_seconds", spark_partition_id()).count().collect()
    assert sorted(row["count"] for row in counts if row.delta_seconds != 0) == [1, 1, 1]
    duplicate_counts = [row["count"] for row in counts if row.delta_seconds == 0]
    assert sum(duplicate_counts) == n_copies - 1 and len(duplicate_counts) > 2


def test_splitting_hot_slices_by_second_preserves_results(spark, odd_dir):
    steps_df = tracks.get_previous_pings(
        load(spark, odd_dir, "pings"), max_slice_pings=30
    )
    assert_same_rows(steps_df.toArrow(), run_sql(tracks_sql.PREVIOUS_PING, odd_dir))


@pytest.mark.parametrize("group_rows", [3, 25_000])
def test_kernels_receive_complete_sorted_groups_regardless_of_batch_size(
    spark, group_rows
):
    def get_span(group):
        return {"first": group["id"][:1], "last": group["id"][-1:]}

    df = spark.range(75_000).withColumn("key", floor(col("id") / group_rows))
    spans_df = kernels.map_sorted_groups(
        df, ["key"], ["id"], get_span, "first bigint, last bigint"
    )
    expected = [
        (first, first + group_rows - 1) for first in range(0, 75_000, group_rows)
    ]
    assert sorted(spans_df.collect()) == expected
