"""Series configuration and catalog operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyseries.functions.scalars import KNOWN_SOURCES, default_category, source_name, strip_text

CONFIG_COLUMNS = ["series_id", "source_series_id", "title", "units", "frequency", "seasonal_adjustment", "tier",
                  "source", "description", "category", "ordinal"]


def request_id(source_series_id, series_id):
    """The provider id to request: the alias when non-empty after trimming, else the series id."""
    alias = F.col(source_series_id) if isinstance(source_series_id, str) else source_series_id
    sid = F.col(series_id) if isinstance(series_id, str) else series_id
    return F.when(F.coalesce(F.length(strip_text(alias)), F.lit(0)) > 0, alias).otherwise(sid)


def load_catalog(config: DataFrame) -> DataFrame:
    """Typed configuration: every row kept, source normalised, description defaulted, request id resolved."""
    return config.select(
        "ordinal", "series_id", request_id("source_series_id", "series_id").alias("request_id"),
        "title", "units", "frequency", "tier", source_name("source").alias("source"),
        F.coalesce("description", F.lit("")).alias("description"),
    )


LOAD_CATALOG_SQL = """
SELECT ordinal, series_id,
       CASE WHEN length(trim(coalesce(source_series_id, ''))) > 0 THEN source_series_id ELSE series_id END AS request_id,
       title, units, frequency, tier,
       CASE WHEN source IS NULL OR trim(source) = '' THEN 'FRED' ELSE upper(trim(source)) END AS source,
       coalesce(description, '') AS description
FROM series_config
"""


def configured_series(config: DataFrame) -> DataFrame:
    """One configuration row per series id: the one with the lowest ordinal.

    ``min(struct(ordinal, ...))`` is a combining aggregate, so repeated ids cost one row per
    map task before the shuffle.
    """
    cols = [c for c in CONFIG_COLUMNS if c not in ("series_id", "ordinal")]
    first = config.where(F.col("series_id").isNotNull()).groupBy("series_id").agg(
        F.min(F.struct("ordinal", *cols)).alias("r"))
    return first.select("series_id", *[F.col(f"r.{c}").alias(c) for c in cols], F.col("r.ordinal").alias("ordinal"))


def resolve_aliases(config: DataFrame) -> DataFrame:
    """Each configured series with the provider request id it is fetched under.

    ``shared`` marks request ids that feed more than one configured series of the same source.
    """
    cs = configured_series(config).select(
        "series_id", source_name("source").alias("source"),
        request_id("source_series_id", "series_id").alias("request_id"))
    fan = cs.groupBy("source", "request_id").agg(F.count(F.lit(1)).alias("n"))
    return cs.join(fan, ["source", "request_id"]).select(
        "series_id", "source", "request_id", (F.col("n") > 1).alias("shared"))


_CONFIGURED_SQL = """
configured AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ordinal) AS rn
                 FROM series_config WHERE series_id IS NOT NULL) WHERE rn = 1)
"""

RESOLVE_ALIASES_SQL = "WITH " + _CONFIGURED_SQL + """,
a AS (
  SELECT series_id,
         CASE WHEN source IS NULL OR trim(source) = '' THEN 'FRED' ELSE upper(trim(source)) END AS source,
         CASE WHEN length(trim(coalesce(source_series_id, ''))) > 0 THEN source_series_id ELSE series_id END AS request_id
  FROM configured)
SELECT series_id, source, request_id, count(*) OVER (PARTITION BY source, request_id) > 1 AS shared FROM a
"""


def _missing_field(c) -> F.Column:
    return c.isNull() | (strip_text(c) == "")


def validate_catalog(config: DataFrame) -> DataFrame:
    """One row per (config row, reason) for every rule the row breaks.

    Reasons: missing_field, unknown_source, duplicate_id, bls_without_alias.
    """
    dup = config.groupBy("series_id").agg(F.count(F.lit(1)).alias("id_rows"))
    src = F.upper(strip_text("source"))
    reasons = F.array_compact(F.array(
        F.when(_missing_field(F.col("title")) | _missing_field(F.col("units")) | _missing_field(F.col("frequency"))
               | F.col("tier").isNull(), F.lit("missing_field")),
        F.when(src.isNotNull() & (src != "") & ~src.isin(KNOWN_SOURCES), F.lit("unknown_source")),
        F.when(F.col("id_rows") > 1, F.lit("duplicate_id")),
        F.when(F.col("series_id").endswith("_BLS") & _missing_field(F.col("source_series_id")), F.lit("bls_without_alias")),
    ))
    return config.join(dup, "series_id", "left").select(
        "ordinal", "series_id", F.explode(reasons).alias("reason"))


VALIDATE_CATALOG_SQL = """
WITH c AS (SELECT *, count(*) OVER (PARTITION BY series_id) AS id_rows FROM series_config)
SELECT ordinal, series_id, 'missing_field' AS reason FROM c
WHERE title IS NULL OR units IS NULL OR frequency IS NULL OR tier IS NULL
   OR trim(title) = '' OR trim(units) = '' OR trim(frequency) = ''
UNION ALL
SELECT ordinal, series_id, 'unknown_source' FROM c
WHERE source IS NOT NULL AND trim(source) <> '' AND upper(trim(source)) NOT IN ('FRED', 'BLS', 'CENSUS', 'TREASURY')
UNION ALL
SELECT ordinal, series_id, 'duplicate_id' FROM c WHERE id_rows > 1
UNION ALL
SELECT ordinal, series_id, 'bls_without_alias' FROM c
WHERE ends_with(series_id, '_BLS') AND (source_series_id IS NULL OR trim(source_series_id) = '')
"""


def seed_catalog(config: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert configured series absent from the catalog; existing rows stay as they are.

    Returns ``(new_catalog, counts)``: the catalog in its stored schema plus a ``seeded``
    flag, and one row with the inserted and skipped counts.
    """
    cs = configured_series(config)
    complete = cs.where(F.col("title").isNotNull() & F.col("units").isNotNull() & F.col("frequency").isNotNull()
                        & F.col("tier").isNotNull())
    fresh = complete.join(catalog.select("series_id"), "series_id", "left_anti")
    cat_default = F.when(F.length(strip_text("category")) > 0, F.col("category")).otherwise(default_category("tier"))
    inserted = fresh.select(
        "series_id", "title", cat_default.alias("category"), "frequency", "units", "seasonal_adjustment", "tier",
        source_name("source").alias("source"), F.col("description").alias("notes"),
        F.current_timestamp().alias("created_at"), F.lit(True).alias("seeded"))
    old = catalog.select("series_id", "title", "category", "frequency", "units", "seasonal_adjustment", "tier",
                         "source", "notes", "created_at", F.lit(False).alias("seeded"))
    present = catalog.select("series_id").distinct().withColumn("present", F.lit(True))
    counts = complete.join(present, "series_id", "left").agg(
        F.count_if(F.col("present").isNull()).alias("inserted"),
        F.count_if(F.col("present")).alias("skipped"))
    return old.unionByName(inserted), counts


SEED_CATALOG_SQL = "WITH " + _CONFIGURED_SQL + """,
complete AS (SELECT * FROM configured WHERE title IS NOT NULL AND units IS NOT NULL AND frequency IS NOT NULL AND tier IS NOT NULL),
fresh AS (SELECT * FROM complete WHERE series_id NOT IN (SELECT series_id FROM series_catalog))
SELECT series_id, title, category, frequency, units, tier, source, false AS seeded FROM series_catalog
UNION ALL
SELECT series_id, title,
       CASE WHEN length(trim(coalesce(category, ''))) > 0 THEN category
            WHEN tier = 1 THEN 'core' WHEN tier = 2 THEN 'extended' ELSE 'tier_' || tier END,
       frequency, units, tier,
       CASE WHEN source IS NULL OR trim(source) = '' THEN 'FRED' ELSE upper(trim(source)) END, true
FROM fresh
"""


SEED_COUNTS_SQL = "WITH " + _CONFIGURED_SQL + """
SELECT count(*) FILTER (WHERE series_id NOT IN (SELECT series_id FROM series_catalog)) AS inserted,
       count(*) FILTER (WHERE series_id IN (SELECT series_id FROM series_catalog)) AS skipped
FROM configured WHERE title IS NOT NULL AND units IS NOT NULL AND frequency IS NOT NULL AND tier IS NOT NULL
"""


#: Fields that a stored series shares with its configuration.
SHARED_FIELDS = ["title", "units", "frequency", "seasonal_adjustment", "tier", "source"]


def catalog_drift(config: DataFrame, catalog: DataFrame) -> DataFrame:
    """Where the stored catalog and the configuration disagree: one row per missing or retired series or changed field.

    Values compare exactly, NULL with NULL too; only sources are normalised first. Both are shown as text.
    """
    def fields(rows: DataFrame, name: str) -> DataFrame:
        values = [source_name("source") if f == "source" else F.col(f).cast("string") for f in SHARED_FIELDS]
        return rows.select("series_id", F.array(*values).alias(name))

    sides = fields(configured_series(config), "new").join(fields(catalog, "old"), "series_id", "full")
    new, old, none = F.col("new"), F.col("old"), F.lit(None).cast("string")

    def difference(kind: str, field: str = "", configured: Column = none, stored: Column = none) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.lit(field).alias("field"), configured.alias("configured"), stored.alias("stored"))

    changed = F.array(*(F.when(~new[k].eqNullSafe(old[k]), difference("changed", f, new[k], old[k])) for k, f in enumerate(SHARED_FIELDS)))
    found = F.when(old.isNull(), F.array(difference("missing"))).when(new.isNull(), F.array(difference("retired"))) \
        .otherwise(F.array_compact(changed))
    return sides.select("series_id", F.explode(found).alias("d")).select("series_id", "d.*")


CATALOG_DRIFT_SQL = "WITH " + _CONFIGURED_SQL + """,
c AS (SELECT series_id, unnest([{'f': 'title', 'v': title}, {'f': 'units', 'v': units}, {'f': 'frequency', 'v': frequency},
        {'f': 'seasonal_adjustment', 'v': seasonal_adjustment}, {'f': 'tier', 'v': CAST(tier AS VARCHAR)},
        {'f': 'source', 'v': coalesce(nullif(upper(trim(source)), ''), 'FRED')}]) AS x FROM configured),
s AS (SELECT series_id, unnest([{'f': 'title', 'v': title}, {'f': 'units', 'v': units}, {'f': 'frequency', 'v': frequency},
        {'f': 'seasonal_adjustment', 'v': seasonal_adjustment}, {'f': 'tier', 'v': CAST(tier AS VARCHAR)},
        {'f': 'source', 'v': coalesce(nullif(upper(trim(source)), ''), 'FRED')}]) AS x FROM series_catalog)
SELECT c.series_id, 'changed' AS kind, c.x.f AS field, c.x.v AS configured, s.x.v AS stored
FROM c JOIN s ON s.series_id = c.series_id AND s.x.f = c.x.f AND s.x.v IS DISTINCT FROM c.x.v
UNION ALL SELECT series_id, 'missing', '', NULL, NULL FROM configured WHERE series_id NOT IN (SELECT series_id FROM series_catalog)
UNION ALL SELECT series_id, 'retired', '', NULL, NULL FROM series_catalog WHERE series_id NOT IN (SELECT series_id FROM configured)
"""


def filter_catalog(catalog: DataFrame, source="bls", tier=None, series_id=None) -> DataFrame:
    """Catalog rows by source (any case, trimmed), tier and id, each with a display label."""
    out = catalog
    if source is not None:
        out = out.where(F.upper(strip_text("source")) == source.strip().upper())
    if tier is not None:
        out = out.where(F.col("tier") == int(tier))
    if series_id is not None:
        out = out.where(F.col("series_id") == series_id)
    return out.select("series_id", "title", "source", "tier",
                      F.concat_ws(" - ", "series_id", "title").alias("label"))


FILTER_CATALOG_SQL = """
SELECT series_id, title, source, tier, series_id || ' - ' || title AS label
FROM series_catalog WHERE upper(trim(source)) = 'BLS'
"""


def catalog_facets(catalog: DataFrame) -> DataFrame:
    """Distinct sources and tiers with the number of catalog rows carrying each."""
    by_source = catalog.where(F.col("source").isNotNull()).groupBy(F.col("source").alias("facet_value")) \
        .agg(F.count(F.lit(1)).alias("series_count")).select(F.lit("source").alias("facet"), "facet_value", "series_count")
    by_tier = catalog.where(F.col("tier").isNotNull()).groupBy(F.col("tier").cast("string").alias("facet_value")) \
        .agg(F.count(F.lit(1)).alias("series_count")).select(F.lit("tier").alias("facet"), "facet_value", "series_count")
    return by_source.unionByName(by_tier)


CATALOG_FACETS_SQL = """
SELECT 'source' AS facet, source AS facet_value, count(*) AS series_count FROM series_catalog
WHERE source IS NOT NULL GROUP BY source
UNION ALL
SELECT 'tier', CAST(tier AS VARCHAR), count(*) FROM series_catalog WHERE tier IS NOT NULL GROUP BY tier
"""
