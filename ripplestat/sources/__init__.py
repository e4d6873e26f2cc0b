"""Schemas, readers and writers: feed files, JDBC databases and the warehouse."""

from ripplestat.sources.schemas import (
    COMMENT_COLUMNS,
    POST_COLUMNS,
    RAW_FEED_SCHEMA,
    STAGING_KEYS,
    TAG_COLUMNS,
    USER_COLUMNS,
)
from ripplestat.sources.warehouse import Warehouse

__all__ = [
    "COMMENT_COLUMNS",
    "POST_COLUMNS",
    "RAW_FEED_SCHEMA",
    "STAGING_KEYS",
    "TAG_COLUMNS",
    "USER_COLUMNS",
    "Warehouse",
]
