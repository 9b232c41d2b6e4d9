"""The four document kinds and their load specs.

A preset names the source table of the mapping, the target tables with
their surrogate id columns, the status that marks a spoiled document, and
whether repeated header tuples collapse.  The column-level rules come from
the mapping table; the target schemas come from the target tables
themselves, as a database's catalog would give them.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from freightdesk.spec import LoadSpec, TableSpec, rules_from_table


@dataclass(frozen=True)
class Kind:
    """A document kind: where its reports live and which tables it loads."""

    name: str
    folder: str
    source: str
    header: str
    header_id: str
    child: str | None = None
    child_id: str | None = None
    parent_id: str | None = None
    status_column: str | None = None
    excluded_status: tuple[str, ...] = ()
    dedupe: bool = False
    log_columns: tuple[str, ...] = ()
    child_log_column: str | None = None


# Status texts that mark a spoiled document, per kind.
SPOILED_STATEMENT = "Испорчена"
SPOILED_CARD = "Испорчена"
SPOILED_REQUEST = "Испорчен"

WAYBILLS = Kind("waybills", "bill", "SrcTableBill", "bills", "bill_id",
                child="bill_cars", child_id="bill_car_id", parent_id="bill_id",
                dedupe=True, log_columns=("bill_num", "dep_st"), child_log_column="car_num")
STATEMENTS = Kind("statements", "vpu", "SrcTableVPU", "statements", "statement_id",
                  child="statement_costs", child_id="cost_line_id", parent_id="statement_id",
                  status_column="pu_state", excluded_status=(SPOILED_STATEMENT,),
                  log_columns=("statement_num",), child_log_column="cost_id")
CARDS = Kind("cards", "nk", "SrcTableNK", "cards", "card_id",
             status_column="card_state", excluded_status=(SPOILED_CARD,),
             log_columns=("card_num",))
REQUESTS = Kind("requests", "z", "SrcTableZ", "requests", "request_id",
                status_column="request_state", excluded_status=(SPOILED_REQUEST,),
                log_columns=("request_num",))

KINDS = {k.folder: k for k in (WAYBILLS, STATEMENTS, CARDS, REQUESTS)}
BY_SOURCE = {k.source: k for k in KINDS.values()}


def make_spec(kind: Kind, field_rules: DataFrame, header: DataFrame,
              child: DataFrame | None = None, **options) -> LoadSpec:
    """The load spec of ``kind`` from the mapping table and the target tables."""
    rules = tuple(rules_from_table(field_rules, kind.source))
    header_spec = TableSpec(kind.header, header.schema, kind.header_id)
    child_spec = None
    if kind.child is not None and child is not None:
        child_spec = TableSpec(kind.child, child.schema, kind.child_id)
    status_field = None
    if kind.status_column:
        for r in rules:
            if not r.is_child and r.dst_field == kind.status_column:
                status_field = r.src_field
                break
    spec = LoadSpec(
        source=kind.source,
        header=header_spec,
        rules=rules,
        child=child_spec,
        parent_id=kind.parent_id if child_spec is not None else None,
        status_field=status_field,
        excluded_status=kind.excluded_status if status_field else (),
        dedupe=kind.dedupe,
    )
    return replace(spec, **options) if options else spec
