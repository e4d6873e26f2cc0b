"""Load one batch of raw user records into the four staging tables as one commit.

The load mirrors a landing-then-merge design: the batch is flattened and
written once as landing tables, which fixes the row kept for each repeated key and cuts the
lineage, and the merges then read those landing tables. Of users and posts only
the files that hold a key of the batch are rewritten; tags and comments only ever
gain rows, so their new rows are written as an extra folder of the stored table. Nothing is visible until the
warehouse publishes the commit, so readers never see a half-merged state and
an interrupted load can simply run again.

Several feed files can load in one call: with an order column (higher means
later), the result equals loading the files one after another, which lets a
stream apply a whole micro-batch of files in one set of distributed joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ripplestat.operators.dedupe import dedupe_by_key
from ripplestat.operators.flatten import (
    ORDER,
    comment_rows,
    explode_posts,
    extract_post_tags,
    extract_posts,
    extract_users,
    post_versions,
    tag_rows,
    user_rows,
)
from ripplestat.operators.joins import broadcast_if_small
from ripplestat.operators.merge import new_rows, upsert_posts, upsert_users
from ripplestat.sources.schemas import (
    COMMENT_COLUMNS,
    POST_KEPT_ON_UPDATE,
    STAGING_KEYS,
    STAGING_SCHEMAS,
    STAGING_TABLES,
    TAG_COLUMNS,
    UPDATED_BY_KEY,
)
from ripplestat.sources.warehouse import Snapshot, Warehouse, in_key_ranges

PUBLISHED_FILES = "published_files"
#: Column by whose value the folders of a table written for several files are parted.
FILE_BLOCK = "file_block"
#: Column that names the physical input file of each record.
PART = "source_part"


#: Users and posts that tracked loads touched, one folder per load.
CHANGED_KEYS = "changed_keys"


def changed_keys(raw: DataFrame) -> DataFrame:
    """The ids that a batch touches: ``kind`` ('user' or 'post') and ``id``."""
    users = raw.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"))
    posts = explode_posts(raw).select(F.lit("post").alias("kind"), F.col("post.post_id").alias("id"))
    return users.union(posts).where(F.col("id").isNotNull()).distinct()


@dataclass
class LoadResult:
    """The published state and the landing folders of one load (none when nothing was new)."""

    snapshot: Snapshot
    landing: dict[str, str]


def numbered_files(records: DataFrame, file_column: str = "feed_file",
                   time_column: str | None = "received_at") -> DataFrame:
    """One row per file of ``records`` with its number 1, 2, ... in ORDER.

    Files go by earliest ``time_column`` value, ties by name, or by name alone.
    The numbering runs over one row per file, not per record.
    """
    if time_column:
        files = records.groupBy(file_column).agg(F.min(time_column).alias("_first_seen"))
        order = [F.col("_first_seen").asc_nulls_last(), F.col(file_column).asc()]
    else:
        files = records.select(file_column).distinct()
        order = [F.col(file_column).asc()]
    return files.withColumn(ORDER, F.row_number().over(Window.orderBy(*order))).select(file_column, ORDER)


def order_files(records: DataFrame, file_column: str = "feed_file",
                time_column: str | None = "received_at") -> DataFrame:
    """Each record with its file's number (see ``numbered_files``) in ORDER.

    The small per-file table is broadcast to the records, so a file holding
    most of the rows is never gathered into one task.
    """
    numbered = numbered_files(records, file_column, time_column)
    return records.join(broadcast_if_small(numbered), file_column)


def published_parts(records: DataFrame, file_column: str = "feed_file") -> DataFrame:
    """The feed files of ``records`` with the physical input files that they came in.

    A feed file may be spread over several input files, which can arrive in different
    micro-batches or runs. Without a column ``PART`` the feed file is its own part.
    """
    part = PART if PART in records.columns else file_column
    return records.select(F.col(file_column).alias("feed_file"), F.col(part).alias("part")).distinct()


def unpublished(warehouse: Warehouse, records: DataFrame, file_column: str = "feed_file") -> DataFrame:
    """The records whose part of their feed file the warehouse has not published yet."""
    snapshot = warehouse.snapshot()
    if PUBLISHED_FILES not in snapshot.tables:
        return records
    # Warehouses written before parts were recorded hold the feed file alone.
    done = (warehouse.spark.read.schema("feed_file string, part string").parquet(*snapshot.tables[PUBLISHED_FILES])
            .select(F.col("feed_file").alias("_done_file"), F.coalesce("part", "feed_file").alias("_done_part")))
    part = PART if PART in records.columns else file_column
    same = (F.col(file_column) == F.col("_done_file")) & (F.col(part) == F.col("_done_part"))
    return records.join(broadcast_if_small(done), same, "left_anti")


def load_batch(warehouse: Warehouse, raw: DataFrame, order_column: str | None = None,
               file_column: str | None = None, tables: Sequence[str] = STAGING_TABLES,
               nulls_distinct: bool = True, extra_appends: dict[str, DataFrame] | None = None,
               notes: dict | None = None, land: bool = True, latest_column: str | None = None,
               track_changes: bool = False) -> LoadResult:
    """Flatten ``raw`` and merge it into the staging ``tables`` in one commit.

    With ``track_changes`` the same commit records the ids of the users and posts that the
    batch touches, so that ``upkeep.update_marts`` need not look at any others. ``latest_column``
    decides between copies of a post (see ``extract_posts``).

    ``file_column`` names the column of the source file; its distinct values
    are recorded in the published-files table of the same commit, so a replay
    can skip them. ``extra_appends`` adds rows to other tables (such as a
    quarantine) in the same commit. With ``land`` off the extracts feed the
    merges straight from the persisted batch, saving one round of writes
    when no batch counts are wanted (every pick is deterministic, so the
    result is the same).
    """
    spark = raw.sparkSession
    base = warehouse.snapshot()
    raw = raw.persist(StorageLevel.MEMORY_AND_DISK)
    extracts = {
        "stg_users": lambda: extract_users(raw, order_column),
        "stg_posts": lambda: extract_posts(raw, order_column, latest_column),
        "stg_post_tags": lambda: extract_post_tags(raw),
        "stg_comments": lambda: comment_rows(raw, order_column),
    }
    side = dict(extra_appends or {})
    if file_column:
        side[PUBLISHED_FILES] = published_parts(raw, file_column)
    if track_changes:
        side[CHANGED_KEYS] = changed_keys(raw)
    try:
        if land:
            first = warehouse.write_many({**{f"_landing/{name}": extracts[name]() for name in tables}, **side})
            landing = {name: first[f"_landing/{name}"] for name in tables}
            appended_side = {name: first[name] for name in side}
            batch = {name: spark.read.parquet(path) for name, path in landing.items()}
        else:
            landing, appended_side = {}, {}
            batch = {name: extracts[name]() for name in tables}
        snap = _merge_and_commit(warehouse, base, batch, tables, nulls_distinct,
                                 side if not land else {}, appended_side,
                                 {"landing": landing, **(notes or {})})
    finally:
        raw.unpersist()
    return LoadResult(snap, landing)


def _merge_and_commit(warehouse: Warehouse, base: Snapshot, batch: dict[str, DataFrame],
                      tables: Sequence[str], nulls_distinct: bool, side: dict[str, DataFrame],
                      appended_side: dict[str, str], notes: dict) -> Snapshot:
    stored = {name: warehouse.table(name, base) for name in tables}
    rewrites, additions, untouched = {}, {}, {}
    for name, upsert in (("stg_users", upsert_users), ("stg_posts", upsert_posts)):
        if name in batch:
            key = UPDATED_BY_KEY[name]
            touched, untouched[name] = warehouse.split_by_keys(name, batch[name].select(key), base)
            rewrites[name] = in_key_ranges(upsert(touched, batch[name]), key)
    if "stg_post_tags" in batch:
        additions["stg_post_tags"] = new_rows(stored["stg_post_tags"], batch["stg_post_tags"], TAG_COLUMNS)
    if "stg_comments" in batch:
        fresh = new_rows(stored["stg_comments"].select(*COMMENT_COLUMNS), batch["stg_comments"],
                         STAGING_KEYS["stg_comments"], nulls_distinct, order_by=[F.col(ORDER).asc()])
        additions["stg_comments"] = fresh.select(*COMMENT_COLUMNS)
    written = warehouse.write_many({**rewrites, **additions, **side})
    replaced = {name: [*untouched[name], written[name]] for name in rewrites}
    appended = {**{name: written[name] for name in [*additions, *side]}, **appended_side}
    return warehouse.commit(base, replaced=replaced, appended=appended, notes=notes)


def _blocks_of(number: int, width: int) -> list[int]:
    """The blocks that hold file ``number`` of up to ``width``, a power of two; the first holds it alone.

    Block 1 holds all files, and blocks 2n and 2n + 1 the two halves of block n.
    """
    block = width + number - 1
    return [block >> level for level in range(width.bit_length())]


def _covering_blocks(start: str, until: str, width: int) -> Column:
    """The fewest blocks that together hold the files from ``start`` up to the one before ``until``."""
    found = []
    for level in range(width.bit_length()):
        size = 1 << level
        first = F.shiftright(F.col(start) + (width - 1 + size - 1), level)
        end = F.shiftright(F.col(until) + (width - 1), level)
        # Halves whose other half is not wholly in the span; the rest is left to larger blocks.
        found += [F.when((first < end) & (first % 2 == 1), first), F.when((first < end) & (end % 2 == 1), end - 1)]
    return F.array_compact(F.array(*found))


def _states(stored: DataFrame, versions: DataFrame, key: str, keep: Sequence[str], width: int) -> DataFrame:
    """The rows of each key after every file; FILE_BLOCK tells after which files a row is there.

    A row that stays for many files is written for a few blocks of files, not for each of them. ``versions`` holds one row per key and file that has it. It counts until the next one; before
    the first, the ``stored`` rows do. Columns in ``keep`` stay as stored, or for a new key as
    its first version has them, and every stored row of a key is updated.
    """
    columns, by_key = stored.columns, Window.partitionBy(key).orderBy(ORDER)
    runs = versions.withColumn("_until", F.coalesce(F.lead(ORDER).over(by_key), F.lit(width + 1)))
    if keep:
        runs = runs.withColumn("_first", F.first(F.struct(*keep)).over(by_key)) \
            .join(stored.select(key, F.struct(*keep).alias("_stored")), key, "left")
        kept = F.coalesce("_stored", "_first")
        runs = runs.withColumns({c: kept[c] for c in keep})
    first = versions.groupBy(key).agg(F.min(ORDER).alias("_until"))
    before = stored.join(first, key).withColumn(ORDER, F.lit(1).cast("long"))
    spans = [df.select(*columns, ORDER, "_until") for df in (runs, before)]
    return spans[0].unionByName(spans[1]).where(F.col(ORDER) < F.col("_until")) \
        .select(*columns, F.explode(_covering_blocks(ORDER, "_until", width)).alias(FILE_BLOCK))


def load_files_one_by_one(warehouse: Warehouse, records: DataFrame, names: Sequence[str],
                          file_column: str = "feed_file", tables: Sequence[str] = STAGING_TABLES,
                          quarantine: DataFrame | None = None, nulls_distinct: bool = True,
                          notes: dict | None = None, published: DataFrame | None = None) -> Snapshot | None:
    """Load the files ``names`` of ``records`` in that order, one commit per file.

    Each commit equals a ``load_batch`` of that file. What every file changes is computed for all
    files together, one job per table, and written into folders for single files or blocks of
    files (see ``_blocks_of``); the commits then only name folders. Stored users and posts whose key none of the files touch are shared by every
    commit; only those that share a data file with a touched one are written again, once. ``published``
    lists the files' parts (see ``published_parts``), also of files without a valid record.
    """
    from ripplestat.operators.merge import split_null_keys

    published = published_parts(records, file_column) if published is None else published
    # One row per file of a micro-batch.
    order = F.broadcast(records.sparkSession.createDataFrame(list(enumerate(names, 1)), f"{ORDER} long, {file_column} string"))
    numbered = records.join(order, file_column).persist(StorageLevel.MEMORY_AND_DISK)
    width = 1 << max(len(names) - 1, 0).bit_length()
    alone = F.col(ORDER) + (width - 1)
    base = warehouse.snapshot()
    shared, parts, untouched = {}, {}, {}
    rows_of = {"stg_users": ("user_id", lambda: dedupe_by_key(user_rows(numbered, ORDER), ["user_id", ORDER]), ()),
               "stg_posts": ("post_id", lambda: post_versions(numbered, ORDER), POST_KEPT_ON_UPDATE)}
    for name, (key, extract, keep) in rows_of.items():
        if name in tables:
            versions = extract()
            # Stored rows, which are long, then stay in the tasks that read them.
            keys = broadcast_if_small(versions.select(key).distinct())
            touched, untouched[name] = warehouse.split_by_keys(name, keys, base)
            keyed, unkeyed = split_null_keys(touched, [key])
            shared[name] = keyed.join(keys, key, "left_anti").unionByName(unkeyed)
            parts[name] = _states(keyed.join(keys, key, "left_semi"), versions, key, keep, width)
    inserts = {"stg_post_tags": (TAG_COLUMNS, TAG_COLUMNS, tag_rows), "stg_comments": (COMMENT_COLUMNS, STAGING_KEYS["stg_comments"], comment_rows)}
    for name, (columns, key, extract) in inserts.items():
        if name in tables:
            fresh = new_rows(warehouse.table(name, base).select(*columns), extract(numbered, ORDER), key, nulls_distinct,
                             order_by=[F.col(ORDER).asc()], carry=[ORDER])
            parts[name] = fresh.withColumn(FILE_BLOCK, alone).drop(ORDER)
    side = {PUBLISHED_FILES: (published, "feed_file"), **({"quarantine": (quarantine, file_column)} if quarantine is not None else {})}
    for name, (df, column) in side.items():
        parts[name] = df.join(order.select(F.col(file_column).alias("_name"), alone.alias(FILE_BLOCK)), F.col(column) == F.col("_name")).drop("_name")
    try:
        written = warehouse.write_many({**{f"{name}_shared": df for name, df in shared.items()}, **parts}, by=FILE_BLOCK)
    finally:
        numbered.unpersist()
    filled = {name: warehouse.subfolders(written[name]) for name in parts}
    snap = base
    for number, file in enumerate(names, 1):
        blocks = [f"{FILE_BLOCK}={block}" for block in _blocks_of(number, width)]
        own = {name: [f"{written[name]}/{block}" for block in blocks if block in filled[name]] for name in parts}
        snap = warehouse.commit(snap, replaced={name: [*untouched[name], written[f"{name}_shared"], *own[name]] for name in shared},
                                appended={name: own[name][0] for name in parts if name not in shared and own[name]},
                                notes={"file": file, **(notes or {})})
    return snap


def load_counts(warehouse: Warehouse, result: LoadResult,
                tables: Sequence[str] = STAGING_TABLES) -> DataFrame:
    """Per staging table: rows of the batch's extract and rows stored after the merge."""
    spark = warehouse.spark
    parts = []
    for name in tables:
        stored = warehouse.table(name, result.snapshot).agg(F.count(F.lit(1))).scalar()
        if name in result.landing:
            batch = spark.read.parquet(result.landing[name]).agg(F.count(F.lit(1)).alias("batch_rows"))
        else:
            batch = spark.range(1).select(F.lit(0).cast("long").alias("batch_rows"))
        parts.append(batch.select(F.lit(name).alias("table_name"), "batch_rows",
                                  stored.alias("stored_rows")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
