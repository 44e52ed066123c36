"""Point-in-polygon joins of fires and reports to counties, and county statistics.

Plan.  Each county's bounding box is cut into square cells of ``cell``
degrees.  For every (county, cell row) the index keeps the county's edges
whose latitude range meets that row's band, grouped by polygon part; the
entry is repeated for each cell of the row inside the box.  A point has one
cell, so the join is an equi-join on (cell_x, cell_y) with an exact edge
test in its condition (ray crossing parity per part, and an on-edge test
for boundaries).  Putting the test in the left join's condition keeps
points that match nothing.

The index grows with the number and detail of the boundaries, not with the
fires.  Spark broadcasts it or shuffles on the cell key by the size it
measures, and adaptive execution splits hot cells.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlens.functions.calendar import with_iso_week
from emberlens.functions.geo import inside_parts, on_edges, polygon_area_km2
from emberlens.functions.numeric import percent
from emberlens.operators.one_row import with_one_row
from emberlens.operators.ranking import exact_quantiles
from emberlens.sources.counties import county_boundaries

DEFAULT_CELL_DEG = 0.25
COUNTY_COLUMNS = ("county_id", "county", "province")


def _edges(boundaries: DataFrame) -> DataFrame:
    """One row per edge: county, part, and the segment ``a -> b``."""
    parts = boundaries.select("county_id", F.posexplode("geometry").alias("part", "rings"))
    edges = parts.select(
        "county_id", "part",
        F.explode(F.flatten(F.transform("rings", lambda ring: F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(ring) - 1, F.lit(1))),
            lambda i: F.struct(ring[i - 1][0].alias("ax"), ring[i - 1][1].alias("ay"),
                               ring[i][0].alias("bx"), ring[i][1].alias("by")))))).alias("e"))
    return edges.where(F.col("e.bx").isNotNull()).select("county_id", "part", "e")


@dataclass
class CountyIndex:
    """Cell index of county edges."""

    index: DataFrame
    cell: float

    @classmethod
    def build(cls, counties: DataFrame, cell: float = DEFAULT_CELL_DEG) -> CountyIndex:
        b = county_boundaries(counties).where(F.size("geometry") > 0)
        e = _edges(b)
        rows = b.select("county_id", F.explode(F.sequence(
            F.floor(F.col("min_lat") / cell).cast("int"),
            F.floor(F.col("max_lat") / cell).cast("int"))).alias("cell_y"))
        lo = F.least(F.col("e.ay"), F.col("e.by"))
        hi = F.greatest(F.col("e.ay"), F.col("e.by"))
        # Edges meeting the band [cell_y * cell, (cell_y + 1) * cell], boundaries included.
        banded = e.join(rows, "county_id").where(
            (lo <= (F.col("cell_y") + 1) * cell) & (hi >= F.col("cell_y") * cell))
        per_part = banded.groupBy("county_id", "cell_y", "part").agg(F.collect_list("e").alias("edges"))
        per_row = per_part.groupBy("county_id", "cell_y").agg(
            F.collect_list("edges").alias("parts"))
        cols = b.select("county_id", "county", "province",
                        F.floor(F.col("min_lon") / cell).cast("int").alias("_x0"),
                        F.floor(F.col("max_lon") / cell).cast("int").alias("_x1"))
        index = per_row.join(cols, "county_id").select(
            *COUNTY_COLUMNS, F.explode(F.sequence("_x0", "_x1")).alias("cell_x"), "cell_y", "parts")
        return cls(index, cell)

    def join(self, points: DataFrame, x: str = "lon", y: str = "lat",
             mode: str = "intersects", how: str = "left") -> DataFrame:
        """Pair points with counties: ``intersects`` (boundary included) or ``within``.

        ``how="left"`` keeps unmatched points with NULL county columns.
        """
        px, py = F.col(x), F.col(y)
        keyed = points.withColumns({"_cx": F.floor(px / self.cell).cast("int"),
                                    "_cy": F.floor(py / self.cell).cast("int")})
        idx = self.index.withColumnRenamed("cell_x", "_icx").withColumnRenamed("cell_y", "_icy")
        on = on_edges(F.col("parts"), px, py)
        inside = inside_parts(F.col("parts"), px, py)
        test = (on | inside) if mode == "intersects" else (inside & ~on)
        cond = (F.col("_cx") == F.col("_icx")) & (F.col("_cy") == F.col("_icy")) & test
        j = keyed.join(idx, cond, how)
        return j.drop("_cx", "_cy", "_icx", "_icy", "parts")


def fires_county_intersects(fires: DataFrame, index: CountyIndex) -> DataFrame:
    """Every fire with each county it touches; unmatched fires once with NULLs."""
    return index.join(fires, mode="intersects")


def reports_county_within(reports: DataFrame, index: CountyIndex) -> DataFrame:
    """Reports with the county strictly containing them; border points unmatched."""
    return index.join(reports, mode="within")


def county_class_counts(pairs: DataFrame, class_col: str, labels, key: str = "county") -> DataFrame:
    """Matched pairs counted per ``key`` and class, one column per label, zero-filled."""
    m = pairs.where(F.col("county_id").isNotNull())
    return m.groupBy(key).agg(*[F.count_if(F.col(class_col) == lab).alias(lab.replace("-", "_"))
                                for lab in labels])


def province_county_stats(counties: DataFrame, name_counts: DataFrame, province: str,
                          classes=("maize_burning", "wheat_burning", "non_crop")) -> DataFrame:
    """Every county of ``province`` with the counts of its name, zero when absent."""
    c = counties.where(F.col("province") == province).select("county_id", "county")
    j = c.join(name_counts, "county", "left")
    filled = [F.coalesce(F.col(k), F.lit(0)).cast("long").alias(k) for k in classes]
    total = sum((F.coalesce(F.col(k), F.lit(0)) for k in classes), F.lit(0)).cast("long")
    return j.select("county_id", "county", *filled, total.alias("total"))


def county_areas(counties: DataFrame) -> DataFrame:
    """Spherical area of each county in km² (outer rings add, holes subtract)."""
    b = county_boundaries(counties)
    return b.select("county_id", "county", polygon_area_km2("geometry").alias("area_km2"))


def county_fire_density(pairs: DataFrame, counties: DataFrame, fires: DataFrame) -> DataFrame:
    """Fires per year per 1,000 km² for every county."""
    counts = pairs.where(F.col("county_id").isNotNull()).groupBy("county_id") \
        .agg(F.count(F.lit(1)).alias("fire_count"))
    n_years = fires.agg(F.countDistinct("year").alias("n_years"))
    a = with_one_row(county_areas(counties).join(counts, "county_id", "left"), n_years)
    fc = F.coalesce("fire_count", F.lit(0)).cast("long")
    dens = F.try_divide(F.try_divide(fc.cast("double"), F.col("n_years")),
                        F.col("area_km2") / 1000.0)
    return a.select("county_id", "county", fc.alias("fire_count"), "n_years", "area_km2",
                    dens.alias("density"))


def county_peak_week(pairs: DataFrame) -> DataFrame:
    """Each county's busiest ISO week of every ISO year and its share of that year.

    ``pairs`` are fire-county pairs with ``acq_date``; unmatched fires are
    ignored.  Pairs are counted per (county, ISO year, week) first, so the
    window over a county's year holds at most 53 rows however many fires
    the county has.  The earlier week wins a tie.
    """
    m = with_iso_week(pairs.where(F.col("county_id").isNotNull()))
    weekly = m.groupBy("county_id", "county", "iso_year", "iso_week").agg(
        F.count(F.lit(1)).alias("week_count"))
    year = Window.partitionBy("county_id", "iso_year")
    ranked = weekly.withColumns({
        "year_count": F.sum("week_count").over(year),
        "_rank": F.row_number().over(year.orderBy(F.desc("week_count"), F.asc("iso_week")))})
    return ranked.where(F.col("_rank") == 1).select(
        "county_id", "county", "iso_year", "iso_week", "week_count", "year_count",
        percent("week_count", "year_count").alias("share_pct"))


def nearest_fire_days(report_pairs: DataFrame, fire_pairs: DataFrame) -> DataFrame:
    """For each report in a county, the closest fire days before and after it.

    ``report_pairs`` have ``report_id``, ``obs_date`` and ``county_id``;
    ``fire_pairs`` have ``acq_date`` and ``county_id``.  Both sides are
    first reduced to distinct (county, day) keys, the two key sets are
    merged in date order with a window per county (at most two rows per
    calendar day, however many reports or fires a county has), and the
    reports join back by (county, day).  A fire on the report's day gives
    both lags 0.  Lags are NULL where the county has no fire on that side.
    """
    fire_days = fire_pairs.where(F.col("county_id").isNotNull()).select(
        "county_id", F.col("acq_date").alias("day")).distinct().withColumn("_fire", F.lit(True))
    report_days = report_pairs.where(F.col("county_id").isNotNull()).select(
        "county_id", F.col("obs_date").alias("day")).distinct().withColumn("_fire", F.lit(False))
    fire_day = F.when(F.col("_fire"), F.col("day"))
    # Range frames on a day number: rows of the same day are peers, so a
    # same-day fire is seen from both sides.
    by_day = Window.partitionBy("county_id").orderBy("_d")
    merged = fire_days.unionByName(report_days) \
        .withColumn("_d", F.datediff("day", F.lit("1970-01-01").cast("date"))).select(
            "county_id", "day", "_fire",
            F.last(fire_day, ignorenulls=True).over(
                by_day.rangeBetween(Window.unboundedPreceding, 0)).alias("prev_fire_date"),
            F.first(fire_day, ignorenulls=True).over(
                by_day.rangeBetween(0, Window.unboundedFollowing)).alias("next_fire_date"))
    lags = merged.where(~F.col("_fire")).select(
        "county_id", F.col("day").alias("obs_date"), "prev_fire_date", "next_fire_date")
    j = report_pairs.where(F.col("county_id").isNotNull()).join(lags, ["county_id", "obs_date"])
    before = F.datediff("obs_date", "prev_fire_date")
    after = F.datediff("next_fire_date", "obs_date")
    return j.withColumns({"days_since_fire": before, "days_to_fire": after,
                          "lag_days": F.least(before, after)})


def year_range(fires: DataFrame, years: tuple[int, int] | None = None) -> DataFrame:
    """One row, ``_from`` and ``_to``: ``years``, or the first and last year that ``acq_date`` covers whole."""
    if years is not None:
        bounds = [F.max(F.lit(y)) for y in years]
    else:
        bounds = [F.year(F.date_sub(F.min("acq_date"), 1)) + 1, F.year(F.date_add(F.max("acq_date"), 1)) - 1]
    return fires.agg(bounds[0].alias("_from"), bounds[1].alias("_to"))


def county_trend(pairs: DataFrame, counties: DataFrame, span: DataFrame) -> DataFrame:
    """Per county: least-squares slope of its annual fire counts over the years.

    ``span`` is the one row of ``year_range``; every county gets a row for
    every year in it, zero where it has no fires, so a county that stops
    burning shows a falling trend.  ``slope`` is fires per year per year;
    NULL with fewer than two years.
    """
    years = span.select(F.when(F.col("_from") <= F.col("_to"), F.sequence("_from", "_to")).alias("_years"))
    counts = pairs.where(F.col("county_id").isNotNull()).groupBy("county_id", "year") \
        .agg(F.count(F.lit(1)).alias("n"))
    grid = with_one_row(counties.select("county_id", "county"), years) \
        .select("county_id", "county", F.explode_outer("_years").alias("year"))
    filled = grid.join(counts, ["county_id", "year"], "left") \
        .withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    g = filled.groupBy("county_id", "county").agg(
        F.count("year").alias("n_years"), F.sum("n").alias("fire_count"),
        F.covar_pop("year", "n").alias("_cxy"), F.var_pop("year").alias("_vx"))
    slope = F.try_divide("_cxy", F.when(F.col("_vx") > 0, F.col("_vx")))
    return g.select("county_id", "county", "n_years", "fire_count", slope.alias("slope"))


def province_season_shift(pairs: DataFrame, span: DataFrame) -> DataFrame:
    """Per province and year: the day of year by which half of its fires burned.

    Only years in ``span``, the one row of ``year_range``, are reported.
    ``pairs`` are fire-county pairs with ``fire_id``, ``year``, ``doy`` and
    ``province``; a fire on a border inside one province counts once.
    ``half_doy`` is the first day whose running count reaches half of the
    year's fires.  Fires are reduced to a day-of-year histogram first, so
    the running count is a window over at most 366 rows per province-year.
    """
    fires = with_one_row(pairs.where(F.col("province").isNotNull()), span) \
        .where(F.col("year").between(F.col("_from"), F.col("_to"))) \
        .select("fire_id", "province", "year", "doy").distinct()
    days = fires.groupBy("province", "year", "doy").agg(F.count(F.lit(1)).alias("n"))
    py = Window.partitionBy("province", "year")
    run = days.withColumns({
        "_cum": F.sum("n").over(py.orderBy("doy").rowsBetween(Window.unboundedPreceding, 0)),
        "_total": F.sum("n").over(py)})
    return run.groupBy("province", "year").agg(
        F.first("_total").alias("fire_count"),
        F.min(F.when(F.col("_cum") * 2 >= F.col("_total"), F.col("doy"))).alias("half_doy"),
        F.min("doy").alias("first_doy"), F.max("doy").alias("last_doy"))


def county_burn_lag(pairs: DataFrame) -> DataFrame:
    """Per county, year and crop: days from the crop's maturity to its fires.

    ``pairs`` are wheat-first classified fire-county pairs (``burn_type``,
    ``doy``, ``maize_doy``, ``wheat_doy`` and the county columns).  The lag
    of a crop fire is its day of year minus the maturity day of the crop it
    was matched to, so negative lags burned before maturity.  The exact
    median comes from a histogram of lags, which lie within the matching
    window, so it stays small however many fires a county has.
    """
    crop_doy = (F.when(F.col("burn_type") == "wheat_burning", F.col("wheat_doy"))
                .when(F.col("burn_type") == "maize_burning", F.col("maize_doy")))
    m = pairs.where(F.col("county_id").isNotNull()).withColumn(
        "lag_days", F.col("doy") - crop_doy).where(F.col("lag_days").isNotNull())
    keys = ["county_id", "county", "year", "burn_type"]
    stats = m.groupBy(*keys).agg(F.count(F.lit(1)).alias("fire_count"),
                                 F.avg("lag_days").alias("mean_lag_days"))
    med = exact_quantiles(m, keys, "lag_days", [0.5], ["median_lag_days"])
    return stats.join(med, keys, "left")
