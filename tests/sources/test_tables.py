"""Tests for Parquet and database tables. JDBC tests use embedded in-memory Derby, so no server or port is needed."""

import uuid
from functools import partial
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from sillon import schemas
from sillon.plans.kpi.indicators import TABLE_SCHEMA
from sillon.plans.kpi.load import KpiTargets, run_daily_load
from sillon.plans.kpi.recovery import rehearse_restart
from sillon.schemas import DATE, LONG, schema_of
from sillon.sources.databases import CatalogTable, JdbcTable
from sillon.sources.folders import Location, passing_work, create_work_dir
from sillon.sources.tables import MissingSourceError, ParquetTable, require_sources
from tests.builders import at, day, farm_row, frame, market_row
from tests.comparison import assert_same_rows, plan_text

DATE_VALUE_SCHEMA = schema_of(d=DATE, v=LONG)


@pytest.fixture
def database(spark):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    options = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    return lambda name, schema, **kwargs: JdbcTable(
        spark, url, name, schema, options, **kwargs
    )


def test_replace_days_preserves_other_partitions(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), DATE_VALUE_SCHEMA, ("d",))
    table.append(
        frame(spark, DATE_VALUE_SCHEMA, [(day(1), 1), (day(2), 2), (day(3), 3)])
    )
    table.replace_days(
        frame(spark, DATE_VALUE_SCHEMA, [(day(2), 20), (day(4), 40)]),
        also_replace=[day(2), day(3)],
    )
    assert_same_rows(table.read(), [(day(1), 1), (day(2), 20), (day(4), 40)])


def test_reading_latest_date_does_not_scan_older_partitions(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), DATE_VALUE_SCHEMA, ("d",))
    table.append(
        frame(spark, DATE_VALUE_SCHEMA, [(day(1), 9), (day(2), 2), (day(3), 3)])
    )
    table.replace_days(frame(spark, DATE_VALUE_SCHEMA, []), also_replace=[day(3)])
    assert table.highest("v") == 9
    # Add a corrupt file so that any scan of this partition fails.
    (tmp_path / f"d={day(1)}" / "broken.parquet").write_text("not Parquet")
    assert table.highest("d") == day(2)
    assert_same_rows(table.read_after("d", day(1)), [(day(2), 2)])


def test_error_lists_all_missing_sources(spark, tmp_path, database):
    sources = {
        "here": ParquetTable(spark, str(tmp_path), DATE_VALUE_SCHEMA),
        "file": ParquetTable(spark, f"{tmp_path}/x", DATE_VALUE_SCHEMA),
    }
    with pytest.raises(MissingSourceError, match=": file, table$"):
        require_sources(sources | {"table": database("absent", DATE_VALUE_SCHEMA)})


def test_jdbc_reads_use_partitioning_and_predicate_pushdown(spark, database):
    table = database("numbers", DATE_VALUE_SCHEMA, split_on="v", splits=3)
    table.create_if_absent()
    assert table.exists() and table.read().isEmpty()
    rows = [(day(n), n + 1000 * (n > 7)) for n in range(1, 20)] + [(day(20), None)]
    table.append(frame(spark, DATE_VALUE_SCHEMA, rows))
    table.create_if_absent()
    incremental_df = table.read_after("d", day(7))
    assert_same_rows(incremental_df, rows[7:])
    assert incremental_df.selectExpr("spark_partition_id()").distinct().count() == 3
    assert (table.highest("d"), table.count()) == (day(20), 20)
    assert "numPartitions=3" in plan_text(
        incremental_df
    ) and "*GreaterThan(d,2025-08-07)" in plan_text(incremental_df)


def test_jdbc_table_rejects_duplicate_key(spark, database):
    table = database("keyed", DATE_VALUE_SCHEMA, unique_key=["d"])
    table.create_if_absent()
    table.append(frame(spark, DATE_VALUE_SCHEMA, [(day(1), 1)]))
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        table.append(frame(spark, DATE_VALUE_SCHEMA, [(day(1), 2)]))
    assert_same_rows(table.read(), [(day(1), 1)])


@pytest.mark.parametrize("kind", ["database", "catalog"])
def test_daily_load_supports_jdbc_and_catalog_tables(spark, tmp_path, database, kind):
    table_factory = database if kind == "database" else partial(CatalogTable, spark)
    farm_table = table_factory("farm", schemas.FARM_SCHEMA)
    market_table = table_factory("market", schemas.MARKET_SCHEMA)
    targets = KpiTargets.under(spark, str(tmp_path), table_factory("kpi", TABLE_SCHEMA))
    farm_table.create_if_absent()
    market_table.create_if_absent()
    market_table.append(
        frame(
            spark,
            schemas.MARKET_SCHEMA,
            [market_row(on=n, niveau_risque_marche="faible") for n in (1, 2)],
        )
    )
    for day_number, load_fn in ((1, run_daily_load), (2, rehearse_restart)):
        farm_table.append(
            frame(
                spark,
                schemas.FARM_SCHEMA,
                [farm_row(on=day_number, statut_culture="normal")],
            )
        )
        report = load_fn(farm_table, market_table, targets, at(days=day_number))
        assert (report.rows_after, report.loaded_today) == (day_number, 1)
    loaded_df = targets.table.read().select(
        "date_obs", "marge_estimee_fcfa", "created_at"
    )
    assert_same_rows(loaded_df, [(day(1), 350, at(days=1)), (day(2), 350, at(days=2))])


def test_write_note_does_not_overwrite_existing_file(spark, tmp_path):
    location = Location(spark, str(tmp_path))
    location.write_note("note", "é")
    with pytest.raises(FileExistsError):
        location.write_note("note", "again")
    assert (location.names(), location.read_note("note")) == (["note"], "é")


def test_only_scoped_work_dirs_are_removed_on_context_exit(spark):
    unscoped_dir = Location(spark, create_work_dir(spark, "lasting"))
    with passing_work(spark):
        scoped_dir = Location(spark, create_work_dir(spark, "passing"))
        assert scoped_dir.exists()
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_work_dir_requires_shared_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_work_dir(SimpleNamespace(sparkContext=spark_context, conf={}), "step")
