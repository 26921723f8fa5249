"""Control tables that track high watermarks for incremental loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, make_dt_interval

from tarnhouse.functions.logic import ColumnOrName, all_of, any_of, as_column
from tarnhouse.operators.dedup import max_per_key
from tarnhouse.operators.schemas import (
    conform_to_schema,
    create_empty_df,
    to_struct_type,
)
from tarnhouse.tables.table import Table

SCHEMA = {
    "source": "string",
    "cutoff": "timestamp_ntz",
    "sequence": "bigint",
    "run_at": "timestamp",
}


class Watermarks:
    """A target table's per-source watermarks: latest loaded timestamp and sequence number, plus last run time."""

    def __init__(self, table: Table):
        self.table = table

    def read(self) -> DataFrame:
        """Return one watermark row per source."""
        return (
            self.table.read()
            if self.table.exists()
            else create_empty_df(self.table.spark, to_struct_type(SCHEMA))
        )

    def advance(
        self,
        df: DataFrame,
        source_col: Column,
        time_col: ColumnOrName | None = None,
        sequence: ColumnOrName | None = None,
    ) -> None:
        """Advance the watermarks to the maximum values in the loaded rows. Watermarks never decrease.

        Call this only after the target write has succeeded, so that a failed load can simply be rerun.
        """
        values = {
            "source": source_col,
            "cutoff": time_col,
            "sequence": sequence,
            "run_at": current_timestamp(),
        }
        incoming_df = df.select(
            *(
                as_column(value).alias(name)
                for name, value in values.items()
                if value is not None
            )
        )
        base = self.table.create(to_struct_type(SCHEMA)).current()
        updated_df = max_per_key(
            conform_to_schema(incoming_df, SCHEMA).unionByName(
                self.table.read(base.number)
            ),
            "source",
        )
        self.table.overwrite(updated_df, base=base)

    def changed_since(
        self, df: DataFrame, source_col: str, time_col: str, look_back_days: int = 0
    ) -> DataFrame:
        """Return rows at or after their source's watermark minus the lookback. Sources without one keep all rows."""
        return self._from_start(
            df,
            source_col,
            time_col,
            col("cutoff") - make_dt_interval(lit(look_back_days)),
        )

    def numbered_after(
        self, df: DataFrame, source_col: str, sequence: str
    ) -> DataFrame:
        """Return rows with a sequence number above their source's watermark. Sources without one keep all rows."""
        return self._from_start(df, source_col, sequence, col("sequence") + 1)

    def _from_start(
        self, df: DataFrame, source_col: str, watermark_col: str, lower_bound: Column
    ) -> DataFrame:
        """Filter by per-source lower bounds. Sources are few, so bounds are inlined for partition and file pruning."""
        # Collect timestamps as strings to avoid session time zone conversion.
        bounds = dict(
            self.read()
            .filter(lower_bound.isNotNull())
            .select("source", lower_bound.cast("string"))
            .collect()
        )
        dtype = df.schema[watermark_col].dataType
        is_source = col(source_col).eqNullSafe
        in_range = any_of(
            is_source(name) & (col(watermark_col) >= lit(bound).cast(dtype))
            for name, bound in bounds.items()
        )
        return df.filter(in_range | all_of(~is_source(name) for name in bounds))

    def last_sequence(self) -> int | None:
        """Return the highest sequence number loaded from any source."""
        return (
            self.read().agg(F.max("sequence")).first()[0]
            if self.table.exists()
            else None
        )

    def reset(self, source: str | None = None) -> None:
        """Delete the watermark for one source, or for all by default, to force a full reload."""
        if self.table.exists():
            self.table.delete_where(
                lit(True) if source is None else col("source") == source
            )
