"""Shared set-up for jobs that read a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightdesk.presets import CARDS, REQUESTS, STATEMENTS, WAYBILLS, Kind, make_spec
from freightdesk.sources.tables import Tables
from freightdesk.spec import LoadSpec


class Job:
    """Tables of one folder plus the load spec of one document kind."""

    def __init__(self, spark: SparkSession, folder: str, kind: Kind, **options):
        self.spark = spark
        self.folder = folder
        self.kind = kind
        self.tables = Tables(spark, folder)
        self.options = options
        self._spec: LoadSpec | None = None

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    @property
    def header(self) -> DataFrame:
        return self.tables[self.kind.header]

    @property
    def child(self) -> DataFrame | None:
        return self.tables[self.kind.child] if self.kind.child else None

    @property
    def spec(self) -> LoadSpec:
        """The load spec; a mapping with a finding is an error for every job of its source."""
        if self._spec is None:
            spec = make_spec(self.kind, self.tables["field_rules"], self.header,
                             self.child, **self.options)
            spec.check()
            self._spec = spec
        return self._spec


def waybill_job(spark: SparkSession, folder: str, **options) -> Job:
    return Job(spark, folder, WAYBILLS, **options)


def statement_job(spark: SparkSession, folder: str, **options) -> Job:
    return Job(spark, folder, STATEMENTS, **options)


def card_job(spark: SparkSession, folder: str, **options) -> Job:
    return Job(spark, folder, CARDS, **options)


def request_job(spark: SparkSession, folder: str, **options) -> Job:
    return Job(spark, folder, REQUESTS, **options)
