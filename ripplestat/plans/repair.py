"""Mend staging tables whose data checks failed, without losing what is taken out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplestat.operators.joins import broadcast_if_small
from ripplestat.operators.merge import split_null_keys
from ripplestat.plans.refresh import report_checks
from ripplestat.sources.schemas import STAGING_KEYS, STAGING_TABLES
from ripplestat.sources.warehouse import Snapshot, Warehouse

#: Rows taken out, as JSON with their table and the reason.
REMOVED = "removed_rows"
WITHOUT_ID, SURPLUS = "without_id", "surplus"
#: Column that no row may lack; the first of each key.
ID = {name: keys[0] for name, keys in STAGING_KEYS.items()}


def _parted(table: DataFrame, name: str) -> dict[str, DataFrame]:
    """The rows that stay, those without an id, and the surplus ones.

    Only rows whose key occurs more than once are compared. Of them one whole row per key stays;
    what remains when these are taken away once each is surplus. Both steps sum up equal
    rows first, so a row repeated very often fills no task.
    """
    keys, columns = list(STAGING_KEYS[name]), table.columns
    with_id = table.where(F.col(ID[name]).isNotNull())
    keyed, unkeyed = split_null_keys(with_id, keys)
    repeated = broadcast_if_small(keyed.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1").select(*keys))
    several = keyed.join(repeated, keys, "left_semi").select(*columns)
    one = several.groupBy(*keys).agg(F.min(F.struct(*columns)).alias("row")).select("row.*")
    single = keyed.join(repeated, keys, "left_anti").select(*columns)
    return {"kept": single.unionByName(one).unionByName(unkeyed),
            WITHOUT_ID: table.where(F.col(ID[name]).isNull()), SURPLUS: several.exceptAll(one)}


def repair_staging(warehouse: Warehouse) -> tuple[Snapshot, DataFrame]:
    """Set aside rows without an id and surplus rows of a key in all four staging tables, then run the checks.

    The tables change in one commit, which also stores every removed row. Comments without an
    author or time never share a key and stay. Returns the new state and the checks' report.
    """
    base = warehouse.snapshot()
    parts = {name: _parted(warehouse.table(name, base), name) for name in STAGING_TABLES}
    removed = [rows[reason].select(F.lit(name).alias("table_name"), F.lit(reason).alias("reason"),
                                   F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row"))
               for name, rows in parts.items() for reason in (WITHOUT_ID, SURPLUS)]
    written = warehouse.write_many({**{name: rows["kept"] for name, rows in parts.items()}, REMOVED: reduce(DataFrame.unionByName, removed)})
    warehouse.commit(base, replaced={name: written[name] for name in STAGING_TABLES}, appended={REMOVED: written[REMOVED]})
    report = report_checks(warehouse)
    return warehouse.snapshot(), report


def repair_counts(warehouse: Warehouse, before: Snapshot, after: Snapshot) -> DataFrame:
    """Per staging table: rows before the repair, rows removed by reason, and rows after it."""
    folders = [path for path in after.tables[REMOVED] if path not in before.tables.get(REMOVED, [])]
    removed = warehouse.spark.read.schema("table_name string, reason string, row string").parquet(*folders).select("table_name", "reason")
    kept = [warehouse.table(name, after).select(F.lit(name).alias("table_name"), F.lit("kept").alias("reason")) for name in STAGING_TABLES]
    # Each table appears, also one without any row.
    names = warehouse.spark.createDataFrame([(name,) for name in STAGING_TABLES], "table_name string").withColumn("reason", F.lit(None))
    rows = reduce(DataFrame.unionByName, [removed, names, *kept])
    return rows.groupBy("table_name").agg(
        F.count("reason").alias("rows_before"), F.count_if(F.col("reason") == WITHOUT_ID).alias("rows_without_id"),
        F.count_if(F.col("reason") == SURPLUS).alias("surplus_rows"), F.count_if(F.col("reason") == "kept").alias("rows_after"))
