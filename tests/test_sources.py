"""Tests for declared schemas, delimited files, scratch tables and atomic publishing."""

import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, transform

from careloom import Chart
from careloom.sources.delimited import (
    CORRUPT_RECORD_COLUMN,
    read_delimited,
    write_delimited,
)
from careloom.sources.layout import TableLayout
from careloom.sources.schemas import SCHEMAS, SchemaError
from careloom.sources.scratch import (
    ANCHOR_COLUMNS,
    anchored_table,
    materialize,
    create_scratch_folder,
    temporary_table,
)
from careloom.sources.warehouse import ConcurrentRunError, append, replace
from tests.building import make_df, collect_sorted_rows
from tests.comparing import data_folder
from tests.failing import FailingWarehouse, Stopped, reopen_warehouse
from tests.planning import explain


@pytest.fixture(scope="module")
def chart(spark) -> Chart:
    return Chart.from_folder(spark, data_folder("sf0.001"))


def test_shared_tables_match_declared_schemas(chart):
    assert {name: chart[name].schema for name in SCHEMAS} == SCHEMAS


def test_missing_column_or_field_raises_schema_error(spark, chart, tmp_path):
    chart["charges"].drop("amt").write.parquet(f"{tmp_path}/charges.parquet")
    encounters = chart["patient_encounter"].withColumn(
        "phq9", col("phq9").dropFields("opt_item_2")
    )
    encounters.write.parquet(f"{tmp_path}/patient_encounter.parquet")
    invalid_chart = Chart.from_folder(spark, str(tmp_path))
    with pytest.raises(SchemaError, match="charges lacks amt"):
        invalid_chart.require("charges", "patient_encounter")
    with pytest.raises(SchemaError, match="patient_encounter.phq9 lacks opt_item_2"):
        invalid_chart["patient_encounter"]
    with pytest.raises(SchemaError, match="person.policies is string"):
        chart.with_tables(person=chart["person"].withColumn("policies", lit("none")))[
            "person"
        ]


def test_partitioned_reordered_and_retyped_tables_are_conformed_to_schema(
    spark, chart, tmp_path
):
    def reorder_and_cast_fields(diagnosis):
        rank = diagnosis["unique_diag_num"].cast("long").alias("UNIQUE_DIAG_NUM")
        return struct(diagnosis["diagnosis_code_id"].alias("diagnosis_code_id"), rank)

    source_df = chart["lab_order_tests"]
    modified_df = source_df.withColumns(
        {"diagnoses": transform("diagnoses", reorder_and_cast_fields), "extra": lit(1)}
    )
    modified_df.write.partitionBy("delete_ind").parquet(
        f"{tmp_path}/lab_order_tests.parquet"
    )
    loaded_df = Chart.from_folder(spark, str(tmp_path))["lab_order_tests"]
    assert loaded_df.dtypes == source_df.dtypes
    assert sorted(map(str, loaded_df.collect())) == sorted(
        map(str, source_df.collect())
    )


def test_reads_tables_from_catalog(spark, chart):
    chart["dosage_orders"].createOrReplaceGlobalTempView("dosage_orders")
    catalog_chart = Chart.from_catalog(spark, "global_temp")
    assert collect_sorted_rows(catalog_chart["dosage_orders"]) == collect_sorted_rows(
        chart["dosage_orders"]
    )


def test_rejects_unknown_table_names(chart):
    with pytest.raises(KeyError, match="persons"):
        chart.with_tables(persons=chart["person"])


@pytest.mark.parametrize("delimiter", [",", "|", "\t"])
def test_delimited_round_trip_preserves_arbitrary_text(spark, tmp_path, delimiter):
    rng = random.Random(4)
    tokens = [
        '"',
        '""',
        ",",
        "|",
        "\t",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\\",
        "\\N",
        "NULL",
        "#",
        "é😀",
    ]

    def random_text() -> str | None:
        return rng.choice(
            [None, *["".join(rng.choices(tokens, k=rng.randint(0, 4)))] * 5]
        )

    source_df = make_df(
        spark,
        "a string, b string, c string",
        [(random_text(), random_text(), random_text()) for _ in range(3000)],
    )
    write_delimited(source_df, f"{tmp_path}/files", delimiter)
    loaded_df = read_delimited(spark, f"{tmp_path}/files", source_df.schema, delimiter)
    assert collect_sorted_rows(loaded_df) == collect_sorted_rows(
        source_df.withColumn(CORRUPT_RECORD_COLUMN, lit(None))
    )


def test_scratch_tables_use_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    materialized_df = materialize(session.range(3), "numbers")
    assert materialized_df.count() == 3 and all(
        str(tmp_path) in file for file in materialized_df.inputFiles()
    )


def test_local_session_creates_scratch_folder_without_setting_checkpoint_dir(spark):
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={}, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert Path(create_scratch_folder(session, "anything")).is_dir()


def test_temporary_table_is_deleted_on_context_exit(spark):
    with temporary_table(spark.range(3), "numbers") as temp_df:
        files = [Path(urlparse(uri).path) for uri in temp_df.inputFiles()]
        assert temp_df.count() == 3 and all(file.exists() for file in files)
    assert not files[0].parents[1].exists() and files[0].parents[2].exists()


def test_join_does_not_shuffle_anchored_table(spark):
    initial_table_count = spark.sql("SHOW TABLES").count()
    with anchored_table(spark.range(0, 99, numPartitions=3), "numbers") as anchored_df:
        doubled_df = (
            anchored_df.repartition(7)
            .groupBy(ANCHOR_COLUMNS)
            .agg(F.sum(2 * col("id")).alias("double"))
        )
        joined_df = anchored_df.join(doubled_df.hint("merge"), ANCHOR_COLUMNS)
        assert collect_sorted_rows(joined_df, "id", "double") == [
            (n, 2 * n) for n in range(99)
        ]
        assert "Exchange" not in explain(joined_df).partition("FileScan")[0]
        assert len(anchored_df.inputFiles()) == 3
    assert spark.sql("SHOW TABLES").count() == initial_table_count


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(sparkContext=context, conf={}), "anything"
        )


def test_parts_are_replaced_and_appended_independently(spark, warehouse):
    warehouse.publish(
        replace("t", spark.range(0, 2), "a"), replace("t", spark.range(5, 6), "b")
    )
    snapshot_df = warehouse.read("t")
    warehouse.publish(
        replace("t", spark.range(0), "a"), append("t", spark.range(9, 10))
    )
    assert collect_sorted_rows(reopen_warehouse(warehouse).read("t")) == [(5,), (9,)]
    assert collect_sorted_rows(warehouse.read("t", "a")) == []
    assert collect_sorted_rows(snapshot_df) == [(0,), (1,), (5,)]


def test_table_can_be_overwritten_from_its_own_data(spark, warehouse):
    warehouse.publish(append("t", spark.range(1, 2)), append("t", spark.range(2, 3)))
    warehouse.publish(replace("t", warehouse.read("t").selectExpr("id * 10 AS id")))
    assert collect_sorted_rows(reopen_warehouse(warehouse).read("t")) == [(10,), (20,)]


def test_failed_write_leaves_all_tables_unchanged(spark, warehouse):
    warehouse.publish(replace("t", spark.range(1)))
    with pytest.raises(Stopped):
        FailingWarehouse(warehouse, "u").publish(
            replace("t", spark.range(7)), append("u", spark.range(7))
        )
    failing_df = spark.range(9).selectExpr("if(id = 8, raise_error('lost'), id) AS id")
    with pytest.raises(Exception, match="lost"):
        warehouse.publish(replace("t", failing_df))
    for instance in (warehouse, reopen_warehouse(warehouse)):
        assert collect_sorted_rows(instance.read("t")) == [(0,)] and not instance.holds(
            "u"
        )


def test_rejects_second_concurrent_publish(spark, warehouse):
    concurrent_writer = reopen_warehouse(warehouse)
    warehouse.publish(append("t", spark.range(1)))
    with pytest.raises(ConcurrentRunError):
        concurrent_writer.publish(append("t", spark.range(1)))
    assert collect_sorted_rows(reopen_warehouse(warehouse).read("t")) == [(0,)]


def test_schema_change_is_rejected_on_append_but_allowed_on_replace(spark, warehouse):
    warehouse.publish(append("t", spark.range(1)))
    with pytest.raises(SchemaError, match="t holds"):
        warehouse.publish(append("t", spark.range(1).toDF("other")))
    warehouse.publish(replace("t", spark.range(1).toDF("other")))
    assert warehouse.read("t").columns == ["other"]


def test_superseded_and_unpublished_folders_are_listed_but_not_removed(
    spark, warehouse
):
    warehouse.publish(replace("t", spark.range(1)))
    [superseded] = warehouse.folders("t")
    warehouse.publish(replace("t", spark.range(2)))
    unpublished = f"{warehouse.folder}/{warehouse.stage(append('u', spark.range(1)))}"
    assert warehouse.unused_folders() == [superseded, unpublished]
    assert Path(superseded).is_dir() and Path(unpublished).is_dir()


def test_compaction_merges_appends_and_preserves_named_parts_and_batch_ids(
    spark, warehouse
):
    warehouse.publish(replace("t", spark.range(9, 10), "named"), batches={"feed": 3})
    warehouse.publish(*(append("t", spark.range(n, n + 1)) for n in range(3)))
    warehouse.compact()
    compacted = reopen_warehouse(warehouse)
    assert collect_sorted_rows(compacted.read("t")) == [(0,), (1,), (2,), (9,)]
    assert len(compacted.folders("t")) == 2 and compacted.holds("t", "named")
    assert compacted.last_batch("feed") == 3


def test_date_partitions_are_appended_replaced_read_and_compacted_independently(
    spark, warehouse
):
    def make_dated_df(*ids: int):
        df = make_df(spark, "id bigint", [(row_id,) for row_id in ids])
        return df.selectExpr("DATE '2018-01-01' + int(id % 10) AS day", "id")

    def read_ids(*days: str) -> list[int]:
        return [
            row_id
            for row_id, in collect_sorted_rows(
                reopen_warehouse(warehouse).read("t", *days), "id"
            )
        ]

    daily_layout = TableLayout(partition_by="day")
    warehouse.publish(append("t", make_dated_df(), layout=daily_layout))
    assert read_ids() == [] and warehouse.read("t").columns == ["day", "id"]
    warehouse.publish(
        *(
            append("t", make_dated_df(n, n + 1, n + 2), layout=daily_layout)
            for n in (0, 10)
        )
    )
    warehouse.publish(replace("t", make_dated_df(21), "2018-01-02", daily_layout))
    warehouse.publish(replace("t", make_dated_df(), "2018-01-03", daily_layout))
    assert (read_ids(), read_ids("2018-01-01"), read_ids("2018-01-03")) == (
        [0, 10, 21],
        [0, 10],
        [],
    )
    with pytest.raises(SchemaError, match="t holds"):
        warehouse.publish(append("t", make_dated_df(0)))

    partly_used_folder = warehouse.folders("t", "2018-01-01")[0].rpartition("/")[0]
    assert partly_used_folder not in warehouse.unused_folders()
    warehouse.compact()
    assert read_ids() == [0, 10, 21] and len(warehouse.folders("t")) == 2
    assert partly_used_folder in warehouse.unused_folders()
