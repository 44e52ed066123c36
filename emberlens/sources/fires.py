"""Cleaning of raw fire detections.

A fire id can be delivered several times: exact re-deliveries and later
revisions.  The row with the latest ``ingested_at`` decides.  That chosen
row is then validated; an invalid chosen row removes the fire id from the
clean table and goes to quarantine with a reason.  Collapsing uses one
aggregation keyed by ``fire_id`` with map-side partial aggregation, so
repeats are combined before the shuffle.  The date text is parsed before
collapsing and every carried column gets its own ``max_by``: with only
fixed-width values in the buffers Spark runs a hash aggregation instead of
sorting all raw rows on both sides of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlens.functions.calendar import dekad
from emberlens.functions.dates import parse_date
from emberlens.functions.numeric import nan_to_null
from emberlens.sources.io import write_table

# Columns of the clean fires table, in order.
CLEAN_FIRE_COLUMNS = [
    "fire_id", "acq_date", "lon", "lat", "frp", "brightness", "confidence", "satellite",
    "daynight", "year", "month", "doy", "ten_day", "ingested_at",
]

# Raw columns each derived clean column needs.
_RAW_NEEDS = {
    "acq_date": ["acq_date"], "lon": ["lon"], "lat": ["lat"], "frp": ["frp"],
    "brightness": ["brightness"], "confidence": ["confidence"], "satellite": ["satellite"],
    "daynight": ["daynight"], "year": ["acq_date"], "month": ["acq_date"], "doy": ["acq_date"],
    "ten_day": ["acq_date"], "ingested_at": ["ingested_at"], "fire_id": [],
}
_VALIDATION_NEEDS = ["acq_date", "lon", "lat", "ingested_at"]

# Clean columns derived from raw text before collapsing.  They are
# fixed-width flags, so asking for them keeps the collapse a hash
# aggregation, where carrying the text itself would not.
_PRE_DERIVED = {
    "is_night": (["daynight"], lambda: F.upper(F.trim(F.col("daynight"))) == "N"),
    "is_terra": (["satellite"], lambda: F.lower(F.trim(F.col("satellite"))) == "terra"),
    "is_aqua": (["satellite"], lambda: F.lower(F.trim(F.col("satellite"))) == "aqua"),
}


def latest_delivery(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``fire_id``: the raw row with the latest ``ingested_at``.

    Rows equal in (fire_id, ingested_at) are identical copies, so taking each
    column from a latest row separately yields one consistent row.
    ``columns`` limits the raw columns carried through the shuffle.
    """
    cols = [c for c in (columns or raw.columns) if c not in ("fire_id", "ingested_at")]
    order = F.col("ingested_at")
    return raw.groupBy("fire_id").agg(
        *[F.max_by(F.col(c), order).alias(c) for c in cols],
        F.max(order).alias("ingested_at"))


def reject_reason(parsed_date: Column, date_missing: Column) -> Column:
    """Why a chosen row is not a usable detection, or NULL when it is."""
    lon, lat = F.col("lon"), F.col("lat")
    return (F.when(date_missing, "missing_date")
            .when(parsed_date.isNull(), "unreadable_date")
            .when(lon.isNull() | lat.isNull(), "missing_coordinates")
            .when((lon == 0) & (lat == 0), "zero_coordinates"))


def normalise_satellite(col: Column) -> Column:
    """Trim and capitalise: ' terra ' -> 'Terra'."""
    s = F.trim(col)
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substr(s, F.lit(2))))


def validate_latest(latest: DataFrame) -> DataFrame:
    """Add ``_date`` and ``reject_reason`` to rows already one per fire id."""
    return latest.withColumn("_date", parse_date("acq_date")).withColumn(
        "reject_reason", reject_reason(F.col("_date"), F.col("acq_date").isNull()))


def raw_columns_for(raw: DataFrame, columns: list[str] | None = None) -> list[str]:
    """Raw columns needed to produce ``columns`` of the clean table."""
    wanted = columns or CLEAN_FIRE_COLUMNS
    needed = {"fire_id", *_VALIDATION_NEEDS}
    for c in wanted:
        needed.update(_PRE_DERIVED[c][0] if c in _PRE_DERIVED else _RAW_NEEDS.get(c, [c]))
    return [c for c in raw.columns if c in needed]


def validated_deliveries(raw: DataFrame, columns: list[str] | None = None,
                         keep_date_text: bool = False) -> DataFrame:
    """Latest delivery per fire id with parsed ``_date`` and ``reject_reason``.

    The raw date text is kept as ``acq_date`` only with ``keep_date_text``
    (for the quarantine, which shows what arrived).
    """
    wanted = columns or CLEAN_FIRE_COLUMNS
    raw_cols = raw_columns_for(raw, columns)
    pre = {c: make() for c, (_, make) in _PRE_DERIVED.items() if c in wanted}
    parsed = raw.select(*raw_cols).withColumns({
        "_date": parse_date("acq_date"), "_date_missing": F.col("acq_date").isNull(), **pre})
    only_pre = {r for c in pre for r in _PRE_DERIVED[c][0]} - set(wanted)
    parsed = parsed.drop(*only_pre)
    if not keep_date_text:
        parsed = parsed.drop("acq_date")
    latest = latest_delivery(parsed)
    return latest.withColumn(
        "reject_reason", reject_reason(F.col("_date"), F.col("_date_missing"))
    ).drop("_date_missing")


def shape_clean(validated: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Valid rows of validated deliveries, as clean fire columns."""
    wanted = columns or CLEAN_FIRE_COLUMNS
    v = validated.where(F.col("reject_reason").isNull())
    d = F.col("_date")
    derived = {
        "acq_date": d,
        "frp": nan_to_null("frp"),
        "satellite": normalise_satellite(F.col("satellite")),
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "doy": F.dayofyear(d).cast("int"),
        "ten_day": dekad(d),
    }
    return v.select(*[derived.get(c, F.col(c)).alias(c) for c in wanted])


def clean_fires(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The clean fires table: one valid row per fire id.

    ``columns`` selects a subset of :data:`CLEAN_FIRE_COLUMNS`; only the raw
    columns those need (plus the ones validation reads) are shuffled.
    """
    return shape_clean(validated_deliveries(raw, columns), columns)


def write_clean_fires(raw: DataFrame, folder: str, quarantine: str = "quarantine") -> DataFrame:
    """Write ``clean_fires`` and the rejected deliveries below ``folder``; return the clean table.

    Raw rows are collapsed once, and both tables are split from the written result.
    The clean table is partitioned by year, so that later jobs read only the years they need.
    """
    spark = raw.sparkSession
    latest = validated_deliveries(raw, CLEAN_FIRE_COLUMNS + ["acq_time", "source_file"], keep_date_text=True)
    latest = spark.read.schema(latest.schema).parquet(write_table(latest, f"{folder}/latest_deliveries"))
    write_table(latest.where(F.col("reject_reason").isNotNull()).drop("_date"), f"{folder}/{quarantine}")
    clean = shape_clean(latest)
    # Few files for each year, and a year too large for one task is split.
    path = write_table(clean.hint("rebalance", "year"), f"{folder}/clean_fires", partition_by=["year"])
    return spark.read.schema(clean.schema).parquet(path).select(*CLEAN_FIRE_COLUMNS)


# Reference SQL (DuckDB) of the clean fires table over the raw
# ``fire_detections`` view, used as a common table expression by the
# reference queries of the jobs.
CLEAN_FIRES_SQL = r"""
latest_fires AS (
    SELECT * FROM fire_detections
    QUALIFY row_number() OVER (PARTITION BY fire_id ORDER BY ingested_at DESC) = 1
),
dated_fires AS (
    SELECT *, CAST(CASE
        WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN try_strptime(t, '%Y-%m-%d')
        WHEN regexp_full_match(t, '\d{4}/\d{1,2}/\d{1,2}') THEN try_strptime(t, '%Y/%m/%d')
        WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN try_strptime(t, '%Y-%m-%d %H:%M:%S')
    END AS DATE) AS d
    FROM (SELECT *, regexp_replace(acq_date, '^\s+|\s+$', '', 'g') AS t FROM latest_fires)
),
clean_fires AS (
    SELECT fire_id, d AS acq_date, lon, lat,
           CASE WHEN isnan(frp) THEN NULL ELSE frp END AS frp,
           brightness, confidence,
           upper(substr(trim(satellite), 1, 1)) || lower(substr(trim(satellite), 2)) AS satellite,
           daynight,
           CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
           CAST(dayofyear(d) AS INTEGER) AS doy,
           CAST(least((day(d) - 1) // 10 + 1, 3) AS INTEGER) AS ten_day,
           ingested_at
    FROM dated_fires
    WHERE acq_date IS NOT NULL AND d IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
      AND NOT (lon = 0 AND lat = 0)
)"""
