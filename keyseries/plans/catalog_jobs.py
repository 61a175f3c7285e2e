"""Jobs over the series configuration and the stored catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyseries.operators import catalog as C
from keyseries.plans import store
from keyseries.session import job_dir, materialize
from keyseries.tables import read_table


def load_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed series configuration with defaults applied."""
    return C.load_catalog(read_table(spark, tables_dir, "series_config"))


def resolve_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider request id of every configured series."""
    return C.resolve_aliases(read_table(spark, tables_dir, "series_config"))


def validate_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid configuration rows with every reason they fail."""
    return C.validate_catalog(read_table(spark, tables_dir, "series_config"))


def filter_catalog(spark: SparkSession, tables_dir: str, source="bls", tier=None, series_id=None) -> DataFrame:
    """Catalog rows by source, tier or id, with a display label."""
    return C.filter_catalog(read_table(spark, tables_dir, "series_catalog"), source, tier, series_id)


def catalog_facets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sources and tiers with series counts."""
    return C.catalog_facets(read_table(spark, tables_dir, "series_catalog"))


def seed_catalog(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Insert configured series absent from the catalog and write the new catalog table.

    The new catalog is written to ``store_dir`` (default: a fresh folder under the shared
    folder). :func:`seed_counts` tells how many series that inserts and skips.
    """
    config = read_table(spark, tables_dir, "series_config")
    catalog = read_table(spark, tables_dir, "series_catalog")
    new_catalog, _ = C.seed_catalog(config, catalog)
    target = store_dir or job_dir(spark, "catalog")
    written = materialize(new_catalog, "catalog-rows")
    store.write_table(written.drop("seeded"), target, "series_catalog")
    return written.select("series_id", "title", "category", "frequency", "units", "tier", "source", "seeded")


def seed_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many configured series a catalog seeding inserts and how many it skips."""
    return C.seed_catalog(read_table(spark, tables_dir, "series_config"), read_table(spark, tables_dir, "series_catalog"))[1]


def catalog_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the stored catalog no longer matches the configuration."""
    return C.catalog_drift(read_table(spark, tables_dir, "series_config"), read_table(spark, tables_dir, "series_catalog"))
