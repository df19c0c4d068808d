"""The three input tables of a subset job: classes, annotations and catalog."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from boxsift.sources.tables import load_table

_REQUIRED_COLUMNS = {
    "classes": ("line_no", "label_name", "category"),
    "annotations": ("line_no", "image_id", "label_name"),
    "catalog": ("line_no", "image_id", "original_url"),
}


class AmbiguousColumnsError(ValueError):
    """Raised when the annotations and the catalog share a column name that would be ambiguous in an export."""


@dataclass(frozen=True)
class Dataset:
    """An annotated image dataset. Each table is ordered by ``line_no``, which can be of any sortable type.

    ``classes`` requires ``label_name`` and ``category``, ``annotations`` requires ``image_id`` and ``label_name``,
    and ``catalog`` requires ``image_id`` and ``original_url``. Additional columns pass through to the export.
    ``headings`` maps column names to export headers; unmapped columns use their own name.
    """

    classes: DataFrame
    annotations: DataFrame
    catalog: DataFrame
    headings: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for role, required_columns in _REQUIRED_COLUMNS.items():
            if missing := [
                name
                for name in required_columns
                if name not in getattr(self, role).columns
            ]:
                raise ValueError(f"The {role} table lacks the columns {missing}.")
        if shared_headers := sorted(
            self._own_headings(self.annotations) & self._own_headings(self.catalog)
        ):
            raise AmbiguousColumnsError(
                f"The annotations and the catalogue both have the columns {shared_headers}."
            )

    def column_headed(self, header: str) -> Column:
        """Return the column with the given CSV header, or a null column if no input file had that header."""
        names = [
            name
            for name, column_header in self.headings.items()
            if column_header == header
        ]
        return col(names[0]) if names else lit(None).cast("string")

    def _own_headings(self, df: DataFrame) -> set[str]:
        return {
            self.headings.get(name, name)
            for name in df.columns
            if name not in ("line_no", "image_id")
        }


def load_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    """Load the dataset from the input tables in ``data_dir``."""
    table_names = "class_descriptions", "box_annotations", "image_catalog"
    return Dataset(*(load_table(spark, data_dir, name) for name in table_names))
