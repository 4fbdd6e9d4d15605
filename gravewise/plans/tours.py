"""Maintenance walking tours: one greedy nearest-neighbour tour per section."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravewise.functions.geo import ROUTING_RADIUS_M
from gravewise.plans.geo import flagged_stops
from gravewise.session import ship_package
from gravewise.sources.tables import Tables

PRIORITY_STEP = 0.037
WALK_M_PER_H = 4200.0

TOUR_SCHEMA = ("section_id long, seq int, plot_id long, leg_m double, cum_m double, "
               "tour_m double, tour_minutes int")


def _haversine_row(lat0, lng0, lat, lng, radius=ROUTING_RADIUS_M):
    p0, p = np.radians(lat0), np.radians(lat)
    dphi = np.radians(lat - lat0)
    dl = np.radians(lng - lng0)
    a = np.sin(dphi / 2) ** 2 + np.cos(p0) * np.cos(p) * np.sin(dl / 2) ** 2
    return radius * 2 * np.arctan2(np.sqrt(a), np.sqrt(1 - a))


def greedy_tour(pdf: pd.DataFrame) -> pd.DataFrame:
    """Greedy tour of one section's stops (runs inside one task per section).

    Starts at the smallest plot id; the next stop minimises distance times the
    priority weight 1 - 0.037 * priority (priority 1-5, else weight 1), ties to
    the smallest plot id.  Distances are computed one row at a time, so memory
    stays linear in the number of stops.
    """
    pdf = pdf.sort_values("plot_id").reset_index(drop=True)
    n = len(pdf)
    lat = pdf["lat"].to_numpy(float)
    lng = pdf["lng"].to_numpy(float)
    pr = pdf["priority"].to_numpy(dtype=float, na_value=np.nan)
    w = np.where((pr >= 1) & (pr <= 5), 1.0 - PRIORITY_STEP * pr, 1.0)
    visited = np.zeros(n, dtype=bool)
    order, legs = [0], [0.0]
    visited[0] = True
    cur = 0
    for _ in range(n - 1):
        d = _haversine_row(lat[cur], lng[cur], lat, lng)
        cost = np.where(visited, np.inf, d * w)
        nxt = int(np.argmin(cost))
        order.append(nxt)
        legs.append(float(d[nxt]))
        visited[nxt] = True
        cur = nxt
    legs_arr = np.array(legs)
    cum = np.cumsum(legs_arr)
    total = float(cum[-1]) if n else 0.0
    return pd.DataFrame({
        "section_id": pdf["section_id"].iloc[order].to_numpy(),
        "seq": np.arange(n, dtype=np.int32),
        "plot_id": pdf["plot_id"].iloc[order].to_numpy(),
        "leg_m": legs_arr, "cum_m": cum, "tour_m": np.full(n, total),
        "tour_minutes": np.full(n, int(np.floor(total / WALK_M_PER_H * 60.0)), dtype=np.int32),
    })


def plan_tours(plots: DataFrame) -> DataFrame:
    """Tours for all sections in parallel, one ``applyInPandas`` group per section."""
    ship_package(plots.sparkSession)
    stops = flagged_stops(plots).select("section_id", "plot_id", "lat", "lng",
                                        F.col("priority").cast("double").alias("priority"))
    return stops.groupBy("section_id").applyInPandas(greedy_tour, TOUR_SCHEMA)


def walking_tours(spark: SparkSession, root: str) -> DataFrame:
    return plan_tours(Tables(spark, root).plots)


def tour_totals(tours: DataFrame) -> DataFrame:
    return (tours.groupBy("section_id")
            .agg(F.count("*").alias("stops"), F.max("tour_m").alias("tour_m"),
                 F.max("tour_minutes").alias("tour_minutes")))


def section_tour_totals(spark: SparkSession, root: str) -> DataFrame:
    return tour_totals(walking_tours(spark, root))
