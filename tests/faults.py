"""Fault injection for simulating a job crash at a specific table write."""

from pyspark.sql import DataFrame

from chargehouse.storage.store import TableStore
from chargehouse.storage.table import Table


class InjectedFailure(Exception):
    pass


class FaultInjectingStore(TableStore):
    """A store with the same root as `store` that raises just before or after writing `table`."""

    def __init__(self, store: TableStore, table: Table, after_writing: bool = False):
        super().__init__(store.spark, store.root)
        self.table_name = table.name
        self.after_writing = after_writing

    def write(self, table: Table, rows: DataFrame, label: str = "", **options) -> None:
        if table.name != self.table_name or self.after_writing:
            super().write(table, rows, label, **options)
        if table.name == self.table_name:
            raise InjectedFailure(table.name)
