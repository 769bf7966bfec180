"""Deliveries that a job has already loaded into a store's typed tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from cotejo.catalog import DATA_TABLES, names
from cotejo.operators.groups import union_by_name
from cotejo.sinks.store import Store
from cotejo.sources.delivery import Delivery


class LoadedDeliveries(Delivery):
    """A store's 14 data tables. ``loaded`` lists the deliveries; its columns define the scope."""

    def __init__(self, store: Store, loaded: DataFrame):
        self.store = store
        self.loaded = loaded
        self.scope = tuple(loaded.columns)

    def table(self, name: str) -> DataFrame:
        columns = [*self.scope, "line_no", *names(DATA_TABLES[name])]
        return self.store.read(name.lower()).selectExpr(columns)

    def listings(self, tables: Collection[str]) -> DataFrame:
        return union_by_name(
            *(
                self.table(name).selectExpr(*self.person, f"'{name}' AS tabla")
                for name in tables
            )
        )

    def scopes(self) -> DataFrame:
        return self.loaded
