"""Jobs that follow fires as they develop, and compare places, periods and feeds: events, alerts, forecasts, levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.operators import cells, events, forecast, nearest, outbreaks, risk, shifts, surface
from emberlens.operators.pollution import pollution_days
from emberlens.operators.spatial import CountyIndex
from emberlens.plans import inputs
from emberlens.plans.stream_jobs import file_glob
from emberlens.session import new_run_dir
from emberlens.sources.io import write_table
from emberlens.sources.reports import located_reports
from emberlens.sources.tables import table_path
from emberlens.streaming.county_alerts import CountyAlertStream


def fire_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the event of every vegetation fire; return each event's duration, size and radiated power."""
    out = (out_dir or new_run_dir(spark, "fire_events")).rstrip("/")
    fires = cells.with_location(inputs.fires(spark, data_dir, ["fire_id", "acq_date", "lon", "lat", "frp"])).drop("lon", "lat")
    # Written first, so that the raw fires are collapsed once and Spark knows whether the static locations can be broadcast.
    fires = spark.read.parquet(write_table(fires, f"{out}/all_fires"))
    static = cells.static_locations(fires).where("is_static").select("loc_x", "loc_y")
    static = spark.read.parquet(write_table(static, f"{out}/static_locations"))
    fires = fires.join(static, ["loc_x", "loc_y"], "left_anti")
    fires = spark.read.parquet(write_table(fires, f"{out}/vegetation_fires"))
    days = spark.read.parquet(write_table(events.event_days(fires), f"{out}/event_days"))
    place = ["loc_x", "loc_y", "acq_date"]
    write_table(fires.join(days.select(*place, "event_id"), place).select("fire_id", "event_id"), f"{out}/event_fires")
    return events.fire_events(days)


def county_fire_alerts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Counties and weeks with more fires than any week of the previous year, kept current from the detection stream."""
    job = CountyAlertStream(spark, inputs.counties(spark, data_dir), state_dir or new_run_dir(spark, "county_fire_alerts"))
    job.run(file_glob(table_path(data_dir, "fire_detections")))
    return job.result()


def pollution_risk_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            first_day: str = "2018-01-01", last_day: str = "2019-12-31") -> DataFrame:
    """Forecast each day's pollution index from earlier days.

    The model sees only days before ``first_day``.  It is saved, and the errors of the
    forecast and of "as yesterday" are written beside it.
    """
    out = (out_dir or new_run_dir(spark, "pollution_risk_forecast")).rstrip("/")
    days = pollution_days(inputs.fires(spark, data_dir, ["fire_id", "acq_date", "frp"])).select("acq_date", "pollution_index")
    history = spark.read.parquet(write_table(forecast.index_history(days, last_day), f"{out}/history"))
    model = spark.read.parquet(write_table(forecast.fit_forecast(history, first_day), f"{out}/model"))
    found = forecast.forecast(history, model).where(f"acq_date >= '{first_day}'")
    found = spark.read.parquet(write_table(found, f"{out}/forecasts"))
    write_table(forecast.forecast_errors(found), f"{out}/errors")
    return found.drop("baseline")


def cell_fire_risk(spark: SparkSession, data_dir: str, out_dir: str | None = None, first_day: str = "2010-01-04",
                   forecast_from: str = "2018-12-31", weeks: int = 52) -> DataFrame:
    """How likely each grid cell is to burn in each week from ``forecast_from`` on, from earlier fires only.

    Both days are Mondays.  The fitted model is saved, and the errors of the forecast and of
    "as often as before" are written beside it.
    """
    out = (out_dir or new_run_dir(spark, "cell_fire_risk")).rstrip("/")
    fires = inputs.fires(spark, data_dir, ["fire_id", "acq_date", "lon", "lat"])
    history = spark.read.parquet(write_table(risk.burning_weeks(fires, first_day, forecast_from, weeks), f"{out}/history"))
    model = risk.fit_risk(history)
    model.write().overwrite().save(f"{out}/model")
    found = spark.read.parquet(write_table(risk.cell_risk(history, model), f"{out}/risks"))
    write_table(risk.risk_errors(found), f"{out}/errors")
    return found.drop("baseline")


def straw_nearest_fires(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 3, days: int = 1) -> DataFrame:
    """The fires nearest to each straw report around its date; reports that no fire confirms are written apart."""
    out = (out_dir or new_run_dir(spark, "straw_nearest_fires")).rstrip("/")
    reports = located_reports(inputs.reports(spark, data_dir))
    reports = spark.read.parquet(write_table(reports, f"{out}/located_reports"))
    fires = inputs.fires(spark, data_dir, ["fire_id", "acq_date", "lon", "lat"])
    found = spark.read.parquet(write_table(nearest.nearest_fires(reports, fires, k, days), f"{out}/nearest_fires"))
    write_table(reports.join(found, "report_id", "left_anti"), f"{out}/unconfirmed_reports")
    return found


def county_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """When burning in each county moved to a lasting new level within 2010-2019."""
    counties = inputs.counties(spark, data_dir)
    fires = inputs.fires(spark, data_dir, ["fire_id", "lon", "lat", "year", "month"])
    pairs = CountyIndex.build(counties).join(fires, how="inner")
    return shifts.level_shifts(pairs.groupBy("county_id", "year", "month").agg(F.count("*").alias("n")), counties)


def fire_density_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fires per small cell, each spread over the cells within 20 km."""
    return surface.density_surface(inputs.fires(spark, data_dir, ["fire_id", "lon", "lat", "year"]))


def burned_places_by_range(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a sketch of the burned places of each day; return how many places burned between any two months."""
    out = (out_dir or new_run_dir(spark, "burned_places_by_range")).rstrip("/")
    fires = inputs.fires(spark, data_dir, ["fire_id", "acq_date", "lon", "lat", "year"]).where("year between 2010 and 2019")
    daily = spark.read.parquet(write_table(surface.daily_place_sketches(fires), f"{out}/daily_places"))
    return surface.burned_places_by_range(daily)


def burning_outbreaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's block of cells and weeks with far more vegetation fires than its place and season explain."""
    fires = inputs.fires(spark, data_dir, ["fire_id", "acq_date", "lon", "lat"])
    return outbreaks.burning_outbreaks(cells.with_static_flag(fires).where("not is_static"))
