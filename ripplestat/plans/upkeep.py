"""Marts kept up to date by what each load changed, instead of being rebuilt.

Beside the marts, their sums are stored: per tag, per location and author, per hour and
weekday, and per author. A load touches few posts. Their former contribution is taken
from the sums and their new one is added, so a mart costs work in proportion to the load
and to its own keys, not to the stored posts. An author of a location counts as long as any
of their rows there is left, which keeps distinct counts exact when posts change place.

Sums and marts change in one commit, so readers see the former ones until all are new. The
commit also tells which staging state they reflect: an update that fails, or is put off for
several loads, is made up for by the next one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplestat.operators import marts
from ripplestat.operators.joins import broadcast_if_small
from ripplestat.plans.load import CHANGED_KEYS
from ripplestat.sources.schemas import STAGING_TABLES
from ripplestat.sources.warehouse import Snapshot, Warehouse

#: Keys of each table of sums; its other columns add up.
SUMS = {
    "author_sums": ["user_id"],
    "tag_sums": ["tag"],
    "location_author_sums": ["location", "user_id"],
    "hour_sums": ["posting_hour", "day_of_week"],
}
#: Marts whose changes are reported, with their key.
REPORTED = {"tag_analysis": "tag", "location_analysis": "location"}


def _sums(tags: DataFrame, posts: DataFrame) -> dict[str, DataFrame]:
    return {"author_sums": marts.author_sums(posts), "tag_sums": marts.tag_sums(tags, posts),
            "location_author_sums": marts.location_author_sums(posts), "hour_sums": marts.hour_sums(posts)}


def _figures(sums: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {"tag_analysis": marts.tag_figures(sums["tag_sums"]),
            "location_analysis": marts.location_figures(sums["location_author_sums"]),
            "time_of_day_activity": marts.hour_figures(sums["hour_sums"])}


def _publish(warehouse: Warehouse, base: Snapshot, sums: dict[str, DataFrame], rows: dict[str, DataFrame],
             users: DataFrame, kept_users: DataFrame | None = None) -> Snapshot:
    """Store sums first, derive the marts from what was stored, and commit all of them."""
    written = warehouse.write_many({**sums, **rows})
    stored = {name: warehouse.spark.read.schema(sums[name].schema).parquet(written[name]) for name in sums}
    engagement = marts.user_figures(users, stored["author_sums"])
    engagement = kept_users.unionByName(engagement) if kept_users is not None else engagement
    written |= warehouse.write_many({**_figures(stored), "user_engagement": engagement})
    return warehouse.commit(base, replaced=written)


def keep_marts(warehouse: Warehouse) -> Snapshot:
    """Build the five marts and their sums from the current staging state."""
    base = warehouse.snapshot()
    users, posts, tags = (warehouse.table(name, base) for name in ("stg_users", "stg_posts", "stg_post_tags"))
    return _publish(warehouse, base, _sums(tags, posts), {"content_performance": marts.content_performance(posts)}, users)


def _reflected_state(warehouse: Warehouse, now: Snapshot) -> Snapshot | None:
    """The state whose staging tables the sums reflect; None if a load since then did not track its changes."""
    state = now
    while state.version > 0:
        before = warehouse.snapshot(state.version - 1)
        if before.tables.get("tag_sums") != now.tables["tag_sums"]:
            return state
        loaded = any(before.tables.get(name) != state.tables.get(name) for name in STAGING_TABLES)
        if loaded and before.tables.get(CHANGED_KEYS) == state.tables.get(CHANGED_KEYS):
            return None
        state = before
    return state


def update_marts(warehouse: Warehouse) -> Snapshot:
    """Bring sums and marts to the current staging state, by the keys that loads since the last update touched.

    Builds them anew where none are kept yet, or where a load did not track its changes.
    """
    now = warehouse.snapshot()
    base = _reflected_state(warehouse, now) if "tag_sums" in now.tables else None
    if base is None:
        return keep_marts(warehouse)
    folders = [path for path in now.tables.get(CHANGED_KEYS, []) if path not in base.tables.get(CHANGED_KEYS, [])]
    if not folders:
        return now
    changed = warehouse.spark.read.schema("kind string, id long").parquet(*folders).distinct()

    def ids(kind: str, name: str) -> DataFrame:
        return broadcast_if_small(changed.where(F.col("kind") == kind).select(F.col("id").alias(name)))

    changed_posts = ids("post", "post_id")
    old, new = (_sums(*(warehouse.table(name, state).join(changed_posts, "post_id", "left_semi")
                        for name in ("stg_post_tags", "stg_posts"))) for state in (base, now))
    sums = {}
    for name, keys in SUMS.items():
        totals = [c for c in new[name].columns if c not in keys]
        removed = old[name].select(*keys, *[(-F.col(c)).alias(c) for c in totals])
        parts = reduce(DataFrame.unionByName, [warehouse.table(name, now), removed, new[name]])
        sums[name] = parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in totals]).where(F.col("post_rows") != 0)

    content = warehouse.table("content_performance", now).join(changed_posts, "post_id", "left_anti").unionByName(
        marts.content_performance(warehouse.table("stg_posts", now).join(changed_posts, "post_id", "left_semi")))
    # Users change with their own record, and with posts that they have, had or gave away.
    authors = reduce(DataFrame.union, [frame["author_sums"].select("user_id") for frame in (old, new)])
    touched = broadcast_if_small(ids("user", "user_id").union(authors).distinct())
    return _publish(warehouse, now, sums, {"content_performance": content},
                    warehouse.table("stg_users", now).join(touched, "user_id", "left_semi"),
                    warehouse.table("user_engagement", now).join(touched, "user_id", "left_anti"))


def changed_figures(warehouse: Warehouse, before: Snapshot, after: Snapshot) -> DataFrame:
    """Tags and locations whose figures differ between two states: ``change`` and the figures after it.

    ``change`` is 'added', 'changed' or 'removed'; a removed item has no figures. Tags have no ``active_users``.
    """
    measures = ["active_users", "total_posts", "total_shares", "total_reactions", "total_comments", "avg_engagement_per_post"]
    parts = []
    for mart, key in REPORTED.items():
        old, new = (warehouse.table(mart, state) for state in (before, after))
        own = [m for m in measures if m in new.columns]
        old, new = (df.select(F.col(key).alias(f"{side}_item"), F.struct(*own).alias(side)) for side, df in (("old", old), ("new", new)))
        both = old.join(new, F.col("old_item") == F.col("new_item"), "full_outer")
        change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed") \
            .when(~F.col("old").eqNullSafe(F.col("new")), "changed")
        figures = [(F.col(f"new.{m}") if m in own else F.lit(None).cast("long")).alias(m) for m in measures]
        parts.append(both.select(F.lit(mart).alias("mart_name"), F.coalesce("new_item", "old_item").alias("item"),
                                 change.alias("change"), *figures).where(F.col("change").isNotNull()))
    return reduce(DataFrame.unionByName, parts)
