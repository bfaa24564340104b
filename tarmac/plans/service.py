"""A long-lived search and report service over cached tables.

``GeoService`` validates the inputs once, keeps the valid tables, the
joined hierarchy and the report sections (memory first, spilling to disk),
and answers later searches and reports from them.  Cached blocks lost with an
executor are recomputed from their short lineage (scan, filter, join).
Results with and without the cache are identical; ``release`` frees it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from tarmac.operators.joins import join_hierarchy
from tarmac.operators.search import country_search
from tarmac.plans.report import Report, build_report
from tarmac.sources import loaders
from tarmac.sources.tables import GeoTables


class GeoService:
    def __init__(self, tables: GeoTables, k: int = 10, cache: bool = True):
        self.cached = cache
        level = StorageLevel.MEMORY_AND_DISK
        keep = (lambda df: df.persist(level)) if cache else (lambda df: df)
        self.countries = keep(loaders.load_countries(tables.countries))
        self.airports = keep(loaders.load_airports(tables.airports))
        self.runways = keep(loaders.load_runways(tables.runways))
        self.hierarchy = keep(join_hierarchy(self.countries, self.airports, self.runways))
        report = build_report(self.countries, self.airports, self.runways, k=k)
        self._report = report.persist() if cache else report

    def report(self) -> Report:
        return self._report

    def search(self, term: str) -> DataFrame:
        return country_search(self.countries, self.airports, self.runways, term)

    def release(self) -> None:
        if not self.cached:
            return
        self._report.unpersist()
        for df in (self.hierarchy, self.runways, self.airports, self.countries):
            df.unpersist()
        self.cached = False
