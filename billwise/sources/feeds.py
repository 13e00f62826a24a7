"""Feed tables: the parsed lines of the client and invoice exports, one table per layout.

Every feed line carries ``file_name`` and ``line_no``; together they fix the original file
and row order, which decides precedence when versions disagree. Invoice feeds also carry
``landed_at``. All other columns are the raw text of the export's fields.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Columns that describe where a line came from rather than what it says.
LINE_COLUMNS = ("file_name", "line_no", "landed_at")

CLIENT_FEEDS = ("client_feed_a", "client_feed_b", "client_feed_c")
INVOICE_FEEDS = ("invoice_feed_a", "invoice_feed_b")

LANDING_FILES = "landing_files"
LANDING_LINES = "landing_lines"

ITEM_FEED = "item_feed"
PRODUCT_FEED = "product_feed"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def data_columns(df: DataFrame) -> list[str]:
    """The export's own fields, in header order."""
    return [c for c in df.columns if c not in LINE_COLUMNS]


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): lines loaded twice are identical copies."""
    return df.dropDuplicates(["file_name", "line_no"])


@dataclass
class Feed:
    """One feed table: its name (reported as ``feed``), its raw lines and, if they are all lines of
    a stored table, that table's ``version``."""

    name: str
    lines: DataFrame
    version: tuple | None = None

    @property
    def columns(self) -> list[str]:
        return data_columns(self.lines)


def spread_lines(lines: DataFrame) -> DataFrame:
    """Spread a feed that scans as fewer partitions than the cluster has cores.

    Small exports often arrive as one Parquet row group, i.e. one task, while standardizing is
    CPU-bound text work. Such inputs are hash-partitioned on (file_name, line_no): the work
    spreads over all cores and copies of a line meet in one partition, so de-duplicating lines
    later needs no further shuffle. Large inputs already scan as many splits and are left as
    they are.
    """
    target = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < target:
        return lines.repartition(target, "file_name", "line_no")
    return lines


def stored_version(table: DataFrame) -> tuple:
    """Changes whenever a stored table is written: its data files, with sizes and times."""
    files = table.select("_metadata.file_path", "_metadata.file_size",
                         "_metadata.file_modification_time")
    return tuple(sorted(map(tuple, files.distinct().collect())))


def read_feeds(spark: SparkSession, root: str, names: tuple[str, ...]) -> list[Feed]:
    tables = [(n, read_table(spark, root, n)) for n in names]
    return [Feed(n, spread_lines(t), stored_version(t)) for n, t in tables]
