"""Dataset configuration, so that jobs do not hard-code column names."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from tierlake.operators.layout import ClusteredLayout, ZOrderLayout


@dataclass(frozen=True)
class CuratedColumn:
    """A curated column: the first non-null of its trimmed raw `sources`, falling back to `default`.

    If `sources` is empty, the raw field of the same name is used. With `blank_as_null`, strings
    that are empty after trimming are treated as null.
    """

    name: str
    sources: Sequence[str] = ()
    default: object = None
    blank_as_null: bool = False


@dataclass(frozen=True)
class DatasetSpec:
    """Configuration for how a dataset is read, cleaned, keyed, stored and aggregated.

    Attributes:
        fields: The raw fields and their Spark types, in order.
        columns: The curated columns, in order.
        keys: The curated columns used as merge keys.
        partition_by: The partition columns of the curated table.
        group_by: The curated columns used as the summary's grouping keys.
        counted: The curated column whose non-null values the summary counts.
        count_name: The name of the summary's count column.
        null_safe_summary: Whether summary merges use null-safe equality on the grouping keys.
        stamp: The name of the processing timestamp column added after the curated columns.
        curated_layout: The optional data layout applied to the curated table on every merge.
        summary_layout: The optional data layout applied to the summary on every merge.
    """

    fields: Mapping[str, str]
    columns: Sequence[CuratedColumn]
    keys: Sequence[str]
    partition_by: Sequence[str]
    group_by: Sequence[str]
    counted: str
    count_name: str
    null_safe_summary: bool = False
    stamp: str = "updated_at"
    curated_layout: ClusteredLayout | None = None
    summary_layout: ZOrderLayout | None = None

    def __post_init__(self):
        source_fields = {
            name for column in self.columns for name in column.sources or [column.name]
        }
        used_columns = {*self.keys, *self.partition_by, *self.group_by, self.counted}
        if unknown := (source_fields - set(self.fields)) | (
            used_columns - set(self.column_names)
        ):
            raise ValueError(
                f"The dataset settings name unknown columns: {sorted(unknown)}"
            )

    @classmethod
    def from_dict(cls, config: Mapping) -> "DatasetSpec":
        """Build a spec from parsed JSON, where each column is a name or a dict of options."""
        columns = [
            (
                CuratedColumn(column)
                if isinstance(column, str)
                else CuratedColumn(**column)
            )
            for column in config["columns"]
        ]
        layout_classes = {
            "curated_layout": ClusteredLayout,
            "summary_layout": ZOrderLayout,
        }
        layouts = {
            name: layout_cls(**config[name])
            for name, layout_cls in layout_classes.items()
            if name in config
        }
        return cls(**{**config, "columns": columns, **layouts})

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def value_names(self) -> list[str]:
        """The names of the non-key curated columns."""
        return [name for name in self.column_names if name not in self.keys]

    @property
    def text_schema(self) -> str:
        """An all-string DDL schema of the raw fields, since feeds may quote values inconsistently."""
        return ", ".join(f"`{name}` string" for name in self.fields)

    def with_blanks_as_null(self) -> "DatasetSpec":
        columns = [replace(column, blank_as_null=True) for column in self.columns]
        return replace(self, columns=columns)

    def with_field(self, name: str, data_type: str) -> "DatasetSpec":
        """Return a copy with an additional raw field and a curated column of the same name."""
        return replace(
            self,
            fields={**self.fields, name: data_type},
            columns=[*self.columns, CuratedColumn(name)],
        )
