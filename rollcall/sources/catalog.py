"""Register published tables for Spark SQL, in a shared catalog database or as temporary views."""

from collections.abc import Iterable
from typing import TYPE_CHECKING
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from rollcall.functions.columns import quoted
from rollcall.schemas import STAR_TABLES, Star
from rollcall.sources.files import FORMAT_OPTIONS, resolve_hadoop_path

if TYPE_CHECKING:
    from rollcall.sources.store import Snapshot, TableStore

_temp_view_roots: WeakKeyDictionary[SparkSession, str] = WeakKeyDictionary()


def create_temp_views(star: Star) -> None:
    """Register the current state of the five star schema tables as temporary views."""
    for table in STAR_TABLES:
        star[table].createOrReplaceTempView(table.name)


def create_synced_temp_views(warehouse: "TableStore") -> None:
    """Create temporary views that refresh whenever this session publishes to the warehouse."""
    _temp_view_roots[warehouse.spark] = warehouse.root
    create_temp_views(warehouse.current().star())


def refresh_catalog_entries(snapshot: "Snapshot", dropped: Iterable[str]) -> None:
    """Update a store's catalog entries and synced temporary views to match a new snapshot.

    No data is copied. Entries are updated one at a time, so the refresh is not atomic.
    """
    spark = snapshot.store.spark
    if _temp_view_roots.get(spark) == snapshot.store.root:
        create_temp_views(snapshot.star())
    if not snapshot.catalog:
        return
    database = quoted(snapshot.catalog)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for table in snapshot.tables:
        _register_catalog_entry(f"{database}.{quoted(table)}", snapshot, table)
    for table in dropped:
        _drop_catalog_entry(spark, f"{database}.{quoted(table)}", "VIEW", "EXTERNAL")


def read_catalog(spark: SparkSession, database: str) -> Star:
    """Read the star schema from its five tables or views in a catalog database."""
    return Star(
        lambda table: table.conform(spark.table(f"{quoted(database)}.{table.name}"))
    )


def _register_catalog_entry(name: str, snapshot: "Snapshot", table: str) -> None:
    spark = snapshot.store.spark
    metadata = snapshot.tables[table]
    schema = StructType.fromJson(metadata["schema"])
    file_format = metadata["format"]
    file_system, root = resolve_hadoop_path(spark, snapshot.store.root)
    root = file_system.makeQualified(root).toString()
    folders = ",".join(metadata["folders"])
    if options := FORMAT_OPTIONS[file_format]:
        # Text formats need a schema and reader options, which a table can store but a view cannot.
        _drop_catalog_entry(spark, name, "VIEW", "EXTERNAL")
        spark.catalog.createTable(
            name, f"{root}/{folders}", file_format, schema, **options
        )
        return

    columns = ", ".join(map(quoted, schema.names))
    source = f"{file_format}.{quoted(f'{root}/{{{folders}}}')}"
    if not folders:
        source = f"inline(CAST(NULL AS ARRAY<STRUCT<{schema.toDDL()}>>))"
    elif "key" in metadata:
        rank_sql = f"row_number() OVER (PARTITION BY {', '.join(metadata['key'])} ORDER BY revision DESC)"
        source = f"(SELECT *, {rank_sql} AS age FROM {source}) WHERE age = 1"
    _drop_catalog_entry(spark, name, "EXTERNAL")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM {source}")


def _drop_catalog_entry(spark: SparkSession, name: str, *table_types: str) -> None:
    """Drop an entry if its type is in `table_types`.

    Dropping a view or an external table leaves the data files in place.
    """
    if spark.catalog.tableExists(name):
        table_type = spark.catalog.getTable(name).tableType
        if table_type in table_types:
            spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")
