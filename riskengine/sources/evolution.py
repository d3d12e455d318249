"""Schema evolution: add and rename table columns without rewriting data files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

from riskengine.sources.lakehouse import Lakehouse, validate_name


@dataclass(frozen=True)
class EvolvingTable:
    """A table whose reads and appends use logical column names that persist across sessions.

    Parquet resolves columns by name, so data files always keep the original (physical) name, and
    the table metadata maps it to the current (logical) name.
    """

    lake: Lakehouse
    name: str

    def read(self) -> DataFrame:
        return self.lake[self.name].toDF(*self._stored_names())

    def append(self, df: DataFrame) -> None:
        column_mapping = self._stored_names()
        self.lake.append(
            self.name, df.select(*column_mapping).toDF(*column_mapping.values())
        )

    def add_column(self, column: str, data_type: DataType) -> None:
        """Add a column that is null for existing rows. Repeating the call is a no-op."""
        column_mapping = self._stored_names()
        if column in column_mapping:
            if self.read().schema[column].dataType != data_type:
                raise ValueError(
                    f"{self.name} already has a column {column} of another type"
                )
        elif column in column_mapping.values():
            raise ValueError(f"the files of {self.name} still use the name {column}")
        else:
            new_columns = {validate_name(column): data_type.simpleString()}
            self.lake.amend(
                self.name, columns=self.lake.record(self.name).columns | new_columns
            )

    def rename_column(self, old_name: str, new_name: str) -> None:
        """Rename a column for both existing and future rows. Repeating the call is a no-op."""
        column_mapping = self._stored_names()
        if (old_name in column_mapping) == (new_name in column_mapping):
            raise ValueError(
                f"cannot rename {old_name} to {new_name} among {list(column_mapping)}"
            )
        if old_name in column_mapping:
            renamed_columns = {column_mapping[old_name]: validate_name(new_name)}
            self.lake.amend(
                self.name, renamed=self.lake.record(self.name).renamed | renamed_columns
            )

    def _stored_names(self) -> dict[str, str]:
        """Map logical column names to physical column names, in schema order."""
        physical_to_logical = self.lake.record(self.name).renamed
        return {
            physical_to_logical.get(physical, physical): physical
            for physical in self.lake[self.name].columns
        }
