"""Table contracts: ordered fields, natural key and a cleaning rule per column."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Cleaning rules a contract column can carry, applied by the Silver conform step.
RULES = ("int", "text", "upper", "code", "number", "level", "flag")


@dataclass(frozen=True)
class TableContract:
    """A source table as the pipeline expects it.

    ``fields`` lists (name, rule) pairs in contract order. ``rule`` is one of
    :data:`RULES`; a ``flag`` column also names its vocabulary in ``flags``.
    """

    name: str
    fields: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    description: str = ""
    flags: dict[str, tuple[tuple[str, ...], str, str]] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [name for name, _ in self.fields]

    def rule(self, column: str) -> str:
        return dict(self.fields)[column]

    def silver_type(self, column: str) -> T.DataType:
        rule = self.rule(column)
        if rule in ("int", "level"):
            return T.IntegerType()
        if rule == "number":
            return T.DoubleType()
        return T.StringType()

    def bronze_schema(self) -> T.StructType:
        """Landed payload: everything text except the integer ``ano`` column(s)."""
        return T.StructType(
            [T.StructField(n, T.IntegerType() if r == "int" else T.StringType()) for n, r in self.fields]
        )

    def silver_schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, self.silver_type(n)) for n in self.columns])
