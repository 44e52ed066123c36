"""How likely each grid cell is to burn in a week, from the weeks before.

Fires are reduced to the weeks in which a cell burned, so the tables here grow
with cells times weeks, not with fires.  Every feature looks back from the
week's Monday, and the model learns only from weeks before the first forecast.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlens.operators.cells import grid_cell

FEATURES = ("ever", "season", "last_week", "last_month", "last_quarter", "all_season", "all_last_week")
# Weeks of history before a week can serve as an example.
LEAST_HISTORY = 104


def burning_weeks(fires: DataFrame, first: str, forecast: str, weeks: int) -> DataFrame:
    """One row per grid cell and week with ``burned`` and the features.

    ``week`` counts from the Monday ``first`` to ``weeks`` weeks from the Monday
    ``forecast``; cells are those with a fire between these two days.  ``known`` is the
    number of weeks before ``forecast``, ``burned_known`` those in which the cell burned.
    """
    cell, start = ["cell_x", "cell_y"], F.to_date(F.lit(first))
    known = F.floor(F.date_diff(F.to_date(F.lit(forecast)), start) / 7).cast("int")
    week = F.floor(F.date_diff("acq_date", start) / 7).cast("int")
    burned = fires.select(*grid_cell(), week.alias("week")).where("week >= 0").distinct().withColumn("burned", F.lit(1))
    cells = burned.where(F.col("week") < known).groupBy(*cell).agg(F.count("*").alias("burned_known"))
    grid = cells.withColumn("known", known).withColumn("week", F.explode(F.sequence(F.lit(0), known + weeks - 1)))
    monday = F.date_add(start, F.col("week") * 7)
    rows = grid.join(burned, [*cell, "week"], "left").withColumn("burned", F.coalesce("burned", F.lit(0))).withColumns(
        # The rare week 53 shares the season of week 52.
        {"iso_week": F.weekofyear(monday), "slot": F.least(F.weekofyear(monday), F.lit(52))})

    own = Window.partitionBy(*cell).orderBy("week")
    # The same season of earlier years: two weeks to either side, all of them over before this week.
    earlier = Window.orderBy("week").rangeBetween(Window.unboundedPreceding, -50)

    def past(weeks_back: int):
        return F.coalesce(F.avg("burned").over(own.rowsBetween(-weeks_back, -1)), F.lit(0.0))

    rows = rows.withColumns({
        "so_far": F.coalesce(F.sum("burned").over(own.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "near": F.avg("burned").over(own.rowsBetween(-2, 2)),
        "last_week": past(1), "last_month": past(4), "last_quarter": past(13)})
    rows = rows.withColumn("same_season", F.avg("near").over(earlier.partitionBy(*cell, "slot")))
    # One row per week for all cells together.
    overall = rows.groupBy("week", "slot").agg(F.avg("burned").alias("share"), F.avg("near").alias("share_near"))
    overall = overall.select("week", F.lag("share").over(Window.orderBy("week")).alias("share_before"),
                             F.avg("share_near").over(earlier.partitionBy("slot")).alias("share_season"))

    def log(share, least: float):
        return F.ln(F.coalesce(share, F.lit(0.0)) + least)

    return rows.join(overall, "week").select(
        *cell, "week", "iso_week", "burned", "so_far", "known", "burned_known",
        F.ln((F.col("so_far") + 0.5) / (F.col("week") + 1)).alias("ever"), log(F.col("same_season"), 0.02).alias("season"),
        "last_week", "last_month", "last_quarter", log(F.col("share_season"), 0.001).alias("all_season"),
        log(F.col("share_before"), 0.001).alias("all_last_week"))


def fit_risk(history: DataFrame) -> PipelineModel:
    """A logistic model of ``burned``, from the known weeks of cells that had burned before.

    Two examples that no cell has, one burned and one not, let it learn from any history.
    """
    seen = history.where((F.col("week") < F.col("known")) & (F.col("week") >= LEAST_HISTORY) & (F.col("so_far") > 0))
    made_up = history.sparkSession.range(2).select(F.col("id").cast("int").alias("burned"), *[F.lit(0.0).alias(c) for c in FEATURES])
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(labelCol="burned", maxIter=50)]).fit(seen.select("burned", *FEATURES).union(made_up))


def cell_risk(history: DataFrame, model: PipelineModel) -> DataFrame:
    """``risk`` of every cell and week from the first forecast on, with the ``baseline``: how often the cell burned before."""
    found = model.transform(history.where(F.col("week") >= F.col("known")))
    chance = F.least(F.greatest(vector_to_array("probability")[1], F.lit(1e-6)), F.lit(1 - 1e-6))
    return found.select("cell_x", "cell_y", "iso_week", (F.col("burned") == 1).alias("burned"), chance.alias("risk"),
                        ((F.col("burned_known") + 1) / (F.col("known") + 2)).alias("baseline"))


def risk_errors(risks: DataFrame) -> DataFrame:
    """Mean logarithmic loss of the forecast and of the baseline, in one row."""
    def loss(name: str):
        return F.avg(-F.ln(F.when(F.col("burned"), F.col(name)).otherwise(1 - F.col(name))))

    return risks.agg(loss("risk").alias("forecast_error"), loss("baseline").alias("baseline_error"))
