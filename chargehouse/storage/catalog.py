"""Register stored tables in the Spark catalog, so any session sharing it can query them by name.

Each table is registered as a view over its live directories, and every commit updates the view
atomically. Unlike catalog tables, views are not cached, so readers never need to refresh them.
"""

from chargehouse.storage import files
from chargehouse.storage.editions import SnapshotLog
from chargehouse.storage.table import Table


def register_table(snapshot_log: SnapshotLog, table: Table, database: str) -> None:
    """Create or replace the view `<database>.<table>` and register it for updates on commit."""
    spark = snapshot_log.spark
    databases = _read_registered_databases(snapshot_log)
    if database not in databases:
        files.write_text(
            spark, _get_registry_path(snapshot_log), "\n".join([*databases, database])
        )
    spark.sql(
        f"CREATE OR REPLACE VIEW {quote_qualified_name(database, table.name)} "
        f"COMMENT {_quote_sql_literal(_get_table_location(snapshot_log))} AS {_build_view_query(snapshot_log, table)}"
    )


def repoint(snapshot_log: SnapshotLog, table: Table) -> None:
    """Update the table's views to its latest snapshot, skipping any now owned by another table."""
    spark = snapshot_log.spark
    for database in _read_registered_databases(snapshot_log):
        view_name = quote_qualified_name(database, table.name)
        exists = spark.catalog.tableExists(view_name)
        if exists and spark.catalog.getTable(
            view_name
        ).description == _get_table_location(snapshot_log):
            spark.sql(
                f"ALTER VIEW {view_name} AS {_build_view_query(snapshot_log, table)}"
            )


def quote_qualified_name(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _build_view_query(snapshot_log: SnapshotLog, table: Table) -> str:
    folders = [
        folder
        for folder in snapshot_log.latest().folders
        if "/rejected=false" in folder
    ]
    columns = ", ".join(
        f"CAST({quote_qualified_name(name) if folders else 'NULL'} AS {dtype}) AS {quote_qualified_name(name)}"
        for name, dtype in table.types.items()
    )
    if not folders:
        return f"SELECT {columns} WHERE false"
    base_path = _get_table_location(snapshot_log)
    source = quote_qualified_name("parquet", f"{base_path}/{{{','.join(folders)}}}")
    return f"SELECT {columns} FROM {source} WITH ('basePath' = {_quote_sql_literal(base_path)})"


def _read_registered_databases(snapshot_log: SnapshotLog) -> list[str]:
    return (
        files.read_text(snapshot_log.spark, _get_registry_path(snapshot_log)) or ""
    ).splitlines()


def _get_registry_path(snapshot_log: SnapshotLog) -> str:
    return f"{snapshot_log.folder}/_databases"


def _get_table_location(snapshot_log: SnapshotLog) -> str:
    return files.resolve_absolute_path(snapshot_log.spark, snapshot_log.folder)


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
