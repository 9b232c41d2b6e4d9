"""The column mapping: rules from source report columns to target columns.

A mapping row says which staged column feeds which target column and what
role it plays: part of the business key, overwritten on a key match, the
column that groups the versions of one document (role 1), or the version
itself (role 2).  Rules for a child table name their parent table; fee rules
carry the cost id given to the column when fees are unpivoted.

The mapping is configuration with a rule per column, so it is collected to the
driver once and turned into frozen dataclasses.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_GROUP = 1
VERSION = 2


@dataclass(frozen=True)
class FieldRule:
    """One mapping rule, with text already trimmed."""

    rule_id: int
    source: str
    src_field: str
    dst_table: str
    dst_field: str
    parent_table: str | None = None
    key: bool = False
    update: bool = False
    version_role: int | None = None
    cost_id: int | None = None

    @property
    def is_child(self) -> bool:
        return bool(self.parent_table)


def _clean(v):
    return v.strip() if isinstance(v, str) else v


def rules_from_rows(rows) -> list[FieldRule]:
    """Build rules from mapping rows (dicts or Rows), trimming every text value."""
    out = []
    for r in rows:
        d = r.asDict() if hasattr(r, "asDict") else dict(r)
        parent = _clean(d.get("parent_table"))
        out.append(
            FieldRule(
                rule_id=int(d["rule_id"]),
                source=_clean(d["src_table"]),
                src_field=_clean(d["src_field"]),
                dst_table=_clean(d["dst_table"]),
                dst_field=_clean(d["dst_field"]),
                parent_table=parent or None,
                key=bool(d.get("id_field")),
                update=bool(d.get("update_field")),
                version_role=(int(d["actual_field"]) if d.get("actual_field") is not None else None),
                cost_id=(int(d["cost_id"]) if d.get("cost_id") is not None else None),
            )
        )
    return sorted(out, key=lambda r: r.rule_id)


def rules_from_table(field_rules: DataFrame, source: str | None = None) -> list[FieldRule]:
    """Collect the mapping table (optionally one source) as rules."""
    df = field_rules
    if source is not None:
        df = df.filter(F.trim(F.col("src_table")) == source)
    return rules_from_rows(df.collect())


@dataclass(frozen=True)
class TableSpec:
    """A target table: its name, schema and surrogate id column."""

    name: str
    schema: T.StructType
    id_column: str

    def field(self, name: str) -> T.StructField:
        for f in self.schema.fields:
            if f.name == name:
                return f
        raise KeyError(f"{self.name} has no column {name!r}")

    def has(self, name: str) -> bool:
        return name in self.schema.fieldNames()


@dataclass(frozen=True)
class LoadSpec:
    """Everything one load needs to know about a document kind.

    ``status_field`` and ``excluded_status`` describe the spoiled-document
    filter (none for waybills).  ``dedupe`` keeps one header per distinct
    converted header tuple, for reports that repeat the header on every
    child row.  ``order`` picks how versions compare: ``"text"`` compares the
    staged text, ``"typed"`` the converted values.
    """

    source: str
    header: TableSpec
    rules: tuple[FieldRule, ...]
    child: TableSpec | None = None
    parent_id: str | None = None
    status_field: str | None = None
    excluded_status: tuple[str, ...] = ()
    dedupe: bool = False
    order: str = "text"
    fee_mode: str = "text"
    case_sensitive: bool = False
    date_pattern: str = "d.M.yyyy[ H:mm[:ss]]"
    fail_fast: bool = False
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    # -- rule slices -----------------------------------------------------
    @property
    def header_rules(self) -> list[FieldRule]:
        return [r for r in self.rules if not r.is_child and r.dst_table == self.header.name]

    @property
    def child_rules(self) -> list[FieldRule]:
        if self.child is None:
            return []
        return [r for r in self.rules if r.is_child and r.dst_table == self.child.name]

    @property
    def key_rules(self) -> list[FieldRule]:
        return [r for r in self.header_rules if r.key]

    @property
    def update_rules(self) -> list[FieldRule]:
        return [r for r in self.header_rules if r.update]

    @property
    def group_rules(self) -> list[FieldRule]:
        return [r for r in self.header_rules if r.version_role == VERSION_GROUP]

    @property
    def version_rules(self) -> list[FieldRule]:
        return [r for r in self.header_rules if r.version_role == VERSION]

    @property
    def child_key_rules(self) -> list[FieldRule]:
        return [r for r in self.child_rules if r.key]

    @property
    def fee_rules(self) -> list[FieldRule]:
        return [r for r in self.child_rules if r.cost_id is not None]

    def source_fields(self) -> list[str]:
        """Every staged column the mapping reads, in rule order."""
        seen: list[str] = []
        for r in self.rules:
            if r.src_field not in seen:
                seen.append(r.src_field)
        return seen

    def check(self) -> None:
        """Raise ``ValueError`` for a mapping that cannot give a valid load."""
        errors = spec_errors(self)
        if errors:
            raise ValueError("; ".join(errors))


def spec_errors(spec: LoadSpec) -> list[str]:
    """Problems that make a load invalid; empty when the spec is usable."""
    errors = []
    for r in spec.rules:
        table = spec.header if r.dst_table == spec.header.name else (
            spec.child if spec.child is not None and r.dst_table == spec.child.name else None)
        if table is None:
            errors.append(f"rule {r.rule_id}: unknown table {r.dst_table!r}")
        elif not table.has(r.dst_field):
            errors.append(f"rule {r.rule_id}: {r.dst_table} has no column {r.dst_field!r}")
    if not spec.key_rules:
        errors.append(f"{spec.source}: no business-key rule")
    if not spec.version_rules:
        errors.append(f"{spec.source}: no version rule")
    if not spec.group_rules:
        errors.append(f"{spec.source}: no version-group rule")
    seen: dict[int, int] = {}
    for r in spec.rules:
        if r.cost_id is None:
            continue
        if r.cost_id in seen:
            errors.append(
                f"{spec.source}: rules {seen[r.cost_id]} and {r.rule_id} share cost id {r.cost_id}")
        else:
            seen[r.cost_id] = r.rule_id
    return errors
