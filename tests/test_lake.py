"""Tests for table storage and maintenance, the catalog, exports and the warehouse."""

import csv
import hashlib
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fleetlake.feeds import EMERGENCY, FEEDS, GPS, TRAFFIC, VEHICLE, WHOLE, build_schema
from fleetlake.plans import quality
from fleetlake.plans.setups import Setup
from fleetlake.plans.shared_sql import TRAFFIC_ROWS, decoded
from fleetlake.sources.catalog import Database, StoredCatalog
from fleetlake.sources.exports import FORMAT_OPTIONS, export, read_export
from fleetlake.sources.files import ManagedOutputFolder, exists
from fleetlake.upkeep.merging import MergedFeed
from fleetlake.upkeep.rollups import DailySpeedRollup
from fleetlake.upkeep.snapshots import extract_snapshots
from fleetlake.upkeep.tables import deduplicate
from fleetlake.workspace import materialize, scratch_folder
from tests.building import (
    append_parquet_file,
    to_arrow_table,
    create_df,
    messages,
    payload,
    records,
    make_tick,
)
from tests.comparing import query_duckdb, assert_same_rows, collect_rows

DAY_S = 86_400
# Synthetic strings that exercise edge cases in CSV writers and databases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " padded ",
    '"',
    '""',
    "\\",
    'a,"b"\\',
    "one\ntwo\r\nthree\r",
    "null",
    "\\N",
    "#1",
    "渋滞😀",
]
EDGE_CASE_RECORDS = [
    {},
    *(
        make_tick(text, n + 1e-6, description=text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "x" * 70_000])
    ),
]


def inject_failure(df):
    return df.withColumn("id", F.raise_error("the job was interrupted").cast("string"))


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )
    with scratch_folder(spark) as scratch_dir:
        spark.range(3).write.parquet(scratch_dir)
    assert scratch_dir.startswith(checkpoint_dir) and not exists(spark, scratch_dir)


def test_managed_output_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedOutputFolder(spark, str(tmp_path))


@pytest.mark.parametrize("name", ["", "..", "../data", "a/b", "*"])
def test_output_name_validation_prevents_path_traversal(lake, name):
    with pytest.raises(ValueError):
        lake.output(name)


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_export_replaces_previous_version_and_round_trips_values(
    spark, lake, file_format
):
    export(
        records(spark, EMERGENCY, [make_tick("old", 0)]), lake, "incidents", file_format
    )
    df = records(spark, EMERGENCY, EDGE_CASE_RECORDS)
    assert_same_rows(export(df, lake, "incidents", file_format), df)


def test_export_directory_and_manifest_expose_only_current_version(
    spark, lake, tmp_path
):
    export_dir = tmp_path / "lake" / "output" / "receivers"
    for version in range(3):
        export(
            records(spark, GPS, [make_tick("a", version), make_tick("b", version)]),
            lake,
            "receivers",
        )
        manifest = (export_dir / "_manifest").read_text().split()
        for location in (str(export_dir), manifest):
            assert_same_rows(
                spark.read.csv(location, header=True).select("id"),
                [(f"a/{version}",), (f"b/{version}",)],
            )


def test_csv_export_is_readable_by_standard_parser(spark, lake, tmp_path):
    export(records(spark, EMERGENCY, EDGE_CASE_RECORDS).coalesce(1), lake, "incidents")
    with next(tmp_path.glob("lake/output/incidents/*/*.csv")).open(
        encoding="utf-8", newline=""
    ) as file:
        descriptions = [row["description"] for row in csv.DictReader(file)]
    assert descriptions == [row.get("description") or "" for row in EDGE_CASE_RECORDS]


def test_failed_export_preserves_previous_version(spark, lake):
    df = records(spark, GPS, [make_tick("a", 0)])
    export(df, lake, "receivers")
    with pytest.raises((PySparkException, Py4JJavaError)):
        export(inject_failure(df), lake, "receivers")
    assert_same_rows(
        read_export(spark, lake.output("receivers").current_path(), GPS.schema), df
    )


def test_crawl_discovers_new_rows_tables_and_partitions(spark, lake, tmp_path):
    database = Database.of(lake)
    data_dir = tmp_path / "lake" / "data"
    (data_dir / "still_empty").mkdir(parents=True)
    append_parquet_file(data_dir / "_spark_metadata", to_arrow_table(GPS, []))
    for crawl_count in (1, 2):
        append_parquet_file(
            data_dir / "gps_data", to_arrow_table(GPS, [make_tick("a", crawl_count)])
        )
        append_parquet_file(
            data_dir / "by_day" / f"day=2024-03-0{crawl_count}",
            to_arrow_table(GPS, [make_tick("a", crawl_count)]),
        )
        assert (
            database.crawl(lake.data_root)
            == database.table_names()
            == ["by_day", "gps_data"]
        )
        assert (
            database.table("gps_data").count()
            == database.table("by_day").count()
            == crawl_count
        )


def test_stored_catalog_tables_are_readable_without_recrawling(spark, tmp_path):
    def make_catalog():
        return StoredCatalog(spark, str(tmp_path / "catalog"), "fleet")

    for root, table in [("one", "gps_data"), ("other", "spare")]:
        append_parquet_file(
            tmp_path / root / table, to_arrow_table(GPS, [make_tick("a", 0)])
        )
        assert make_catalog().crawl(str(tmp_path / root)) == [table]
    for table in ("gps_data", "uncrawled"):
        append_parquet_file(
            tmp_path / "one" / table, to_arrow_table(GPS, [make_tick("a", 30)])
        )
    assert sorted(make_catalog().definitions()) == ["gps_data", "spare"]
    assert collect_rows(
        make_catalog().open().sql("SELECT count(*), max(hour(timestamp)) FROM gps_data")
    ) == [(2, 22)]
    assert not spark.catalog.tableExists("gps_data")


def test_extract_snapshots_deduplicates_inline_images(spark, lake):
    kinds = {
        "QQ==": "inline",
        "QR==": "inline",
        "QUJD": "inline",
        "": "none",
        None: "none",
        "https://a.test/1": "link",
    }
    kinds |= dict.fromkeys(
        ["QQ", "Q===", "QUJ\n", "QQ==QQ==", "HTTP://a", "éé"], "damaged"
    )
    metadata_df = extract_snapshots(
        records(
            spark, TRAFFIC, [{"id": text, "snapshot": text} for text in 2 * [*kinds]]
        ),
        lake,
    )
    assert_same_rows(metadata_df.select("id", "kind"), 2 * [*kinds.items()])
    expected_images = [
        (hashlib.sha256(image).hexdigest(), image) for image in (b"A", b"ABC")
    ]
    assert_same_rows(lake.table("traffic_images").read(), expected_images)


def test_sql_binds_parameters_runs_in_utc_and_preserves_session_state(
    spark, lake, tmp_path
):
    append_parquet_file(
        tmp_path / "gps",
        to_arrow_table(GPS, [make_tick("o'clock", 0), make_tick("other", 0)]),
    )
    database = Database.of(lake)
    original_zone = spark.conf.get("spark.sql.session.timeZone")
    database.register("gps", str(tmp_path / "gps"))
    result_df = database.sql(
        "SELECT hour(timestamp) FROM gps WHERE deviceId = :device",
        {"device": "o'clock"},
    )
    assert collect_rows(result_df) == [(22,)]
    assert (
        spark.catalog.currentDatabase(),
        spark.conf.get("spark.sql.session.timeZone"),
    ) == ("default", original_zone)


def test_upsert_moves_corrected_record_without_rewriting_other_partitions(spark, lake):
    misdated_row = make_tick("a", 0)
    unaffected_row = make_tick("b", 5 * DAY_S)
    merged = MergedFeed(lake, VEHICLE)
    merged.start_from(
        records(spark, VEHICLE, [misdated_row, misdated_row, unaffected_row, {}])
    )
    original_partition_dir = merged.table.partitions()["event_date=2024-03-15"]
    for _ in range(2):
        merged.merge(
            messages(
                spark,
                VEHICLE,
                [payload(VEHICLE, make_tick("a", DAY_S, id=misdated_row["id"]))],
            )
        )
    assert len(list(merged.table.complete_paths())) == 2
    expected_origins = [
        (misdated_row["id"], "topic"),
        (unaffected_row["id"], "lake"),
        (None, "lake"),
    ]
    assert_same_rows(merged.read().select("id", "origin"), expected_origins)
    assert merged.table.partitions()["event_date=2024-03-15"] == original_partition_dir


def test_late_readings_idempotently_update_only_affected_partitions(spark, lake):
    initial_rows = [make_tick("a", 0, speed=10.0), make_tick("a", DAY_S, speed=50.0)]
    rollup = DailySpeedRollup(lake)
    rollup.start_from(records(spark, VEHICLE, initial_rows))
    original_partition_dir = rollup.figures.partitions()["day=2024-03-11"]
    for _ in range(2):
        stats_df = rollup.update(
            records(spark, VEHICLE, [initial_rows[0], make_tick("a", 30, speed=20.0)])
        )
        assert_same_rows(
            stats_df.select("day", "readings", "mean_speed", "change"),
            [
                (date(2024, 3, 10), 2, 15.0, "updated"),
                (date(2024, 3, 11), 1, 50.0, "unchanged"),
            ],
        )
    assert rollup.figures.partitions()["day=2024-03-11"] == original_partition_dir
    assert [
        len(list(table.complete_paths())) for table in (rollup.figures, rollup.readings)
    ] == [2, 2]


def test_partitioned_table_read_does_not_list_old_versions(spark, lake, monkeypatch):
    table = lake.partitioned_table("counts", build_schema(n=WHOLE, part=WHOLE), "part")
    for version in range(4):
        table.replace(create_df(spark, [(version, min(version, 1))], "n INT, part INT"))
    monkeypatch.delattr("fleetlake.sources.files.subfolders")
    assert_same_rows(table.read(), [(0, 0), (3, 1)])


def test_deduplicate_writes_null_id_rows_to_separate_table(spark, lake):
    deduplicate(
        records(spark, GPS, [make_tick("a", 0), make_tick("b", 0, id=None), {}, {}]),
        GPS,
        lake,
    )
    assert_same_rows(
        lake.table("gps_without_id").read().select("deviceId"),
        [("b",), (None,), (None,)],
    )


def test_validation_stores_valid_records_and_quarantines_raw_invalid_messages(
    spark, lake, awkward_dir
):
    quality.quarantine(spark, awkward_dir, Setup(lake.root))
    is_valid = "coalesce(id <> '' AND deviceId <> '' AND timestamp IS NOT NULL, false)"
    for feed in FEEDS:
        valid_rows = query_duckdb(
            f"SELECT * FROM {decoded(feed)} WHERE {is_valid}", awkward_dir
        )
        invalid_rows = query_duckdb(
            f"SELECT key, value FROM {decoded(feed, 'key', 'value')} WHERE NOT {is_valid}",
            awkward_dir,
        )
        assert_same_rows(lake.table(f"{feed.name}_valid").read(), valid_rows)
        assert_same_rows(
            lake.table("quarantine")
            .read()
            .filter(F.col("feed") == feed.table)[["key", "value"]],
            invalid_rows,
        )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_compaction_preserves_rows_and_writes_one_file_per_small_partition(
    spark, lake, data_dirs, tables
):
    data_dir = data_dirs[tables]
    reference_sql = f"""
        SELECT timestamp::DATE, count(*), count(DISTINCT id), sum(coalesce(length(snapshot), 0)),
               min(timestamp), max(timestamp), 1
        FROM {TRAFFIC_ROWS} GROUP BY ALL"""
    for _ in range(2):
        assert_same_rows(
            quality.lake_compact_by_day(spark, data_dir, Setup(lake.root)),
            query_duckdb(reference_sql, data_dir),
        )
