"""Expose the target as a source, so that reports and audits can also run on migrated data."""

from pyspark.sql import DataFrame

from reelshift import model
from reelshift.functions.ids import uuid_to_id
from reelshift.sources.base import Source
from reelshift.sources.target import Target


class MigratedSource(Source):
    """Exposes target tables under their source names, with integer ids and exact payment amounts.

    Columns that are not migrated, such as rental dates, are absent, and a job that needs one fails.
    """

    def __init__(self, target: Target):
        self._target = target

    def __getitem__(self, table: str) -> DataFrame:
        layout = model.EXACT_COPY_TABLES[table]
        df = self._read(layout)
        if layout in model.UUID_KEYED_TABLES:
            return df.withColumns({column: uuid_to_id(column) for column in layout.key})
        if layout is model.CITY:
            return df.join(self.country_names(), "country_id", "left")
        return df

    def country_names(self) -> DataFrame:
        return self._read(model.COUNTRY)

    def _read(self, layout: model.Layout) -> DataFrame:
        table = self._target.table(layout)
        if not table.is_loaded:
            raise KeyError(
                f"the target has no {layout.name} yet; run migrate_{layout.name} first"
            )
        return table.read()
