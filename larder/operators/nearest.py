"""Exact neighbour search between two point sets without comparing all pairs.

Points are mapped to the unit sphere and bucketed into cubic cells of a 3-D grid at
several resolutions (``LEVEL_MILES``; the last level spans the globe). Straight-line
(chord) distance is monotone in great-circle distance, so every point within chord
``s`` of a query lies in the 27 cells around the query's cell at cell size ``s``.

Neighbour search (``knn_candidates``) runs in one pass:

1. per level, count the distinct groups (say suppliers) in each cell: a small aggregate;
2. for each query, find the finest level whose *own* cell holds at least ``k`` groups:
   the ``k``-th nearest group is then no farther than that cell's diagonal;
3. search the 27 cells around the query one level coarser (cell size about 2x, which
   exceeds the diagonal, sqrt(3) times the cell, plus the tie margin; checked below at
   import), or the global level when no level qualifies.

Every target within the ``k``-th nearest group's distance plus ``margin_miles`` is
returned, so callers can rank by rounded distance with exact tie-breaks. All steps are
equi-joins on integer cell keys, so Spark hashes, broadcasts or sort-merges them as
sizes dictate; no step is a cross product, and queries and targets are de-duplicated
points, so a place holding many customers is searched once.

Radius search (``within_radius``) is the single-level case: cell size at least the
radius, 27 cells, exact distance filter.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.geo import chord_for_miles, haversine_m, meters_to_miles, unit_xyz

# Cell sizes of the search levels, as arc lengths in miles, doubling; the last level
# holds the whole sphere in at most eight cells.
LEVEL_MILES = (6.25, 12.5, 25.0, 50.0, 100.0, 200.0, 400.0, 800.0, 1600.0, 3200.0, 6400.0, 1.0e9)
# Extra reach beyond the k-th distance, so that every target whose distance rounds to
# the same hundredth of a mile as the k-th is still found.
TIE_MARGIN_MILES = 0.011


def _check_levels(levels) -> None:
    """Each level's cell must exceed the previous cell's diagonal plus the tie margin.

    The global level (cell size 2, the whole sphere within 27 cells) needs no bound.
    """
    sizes = _cell_sizes(levels)
    margin = chord_for_miles(TIE_MARGIN_MILES)
    for finer, coarser in zip(sizes, sizes[1:]):
        if coarser < 2.0 and coarser < math.sqrt(3.0) * finer + margin:
            raise ValueError(f"search levels too far apart: {finer} then {coarser}")


_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def _cell_sizes(levels) -> list[float]:
    return [max(chord_for_miles(m), 1e-9) if m < 1e8 else 2.0 for m in levels]


_check_levels(LEVEL_MILES)


def _with_xyz(df: DataFrame, lat: str, lon: str, prefix: str) -> DataFrame:
    x, y, z = unit_xyz(lat, lon)
    return df.withColumns({f"{prefix}x": x, f"{prefix}y": y, f"{prefix}z": z})


def _cell(c: Column, size) -> Column:
    return F.floor(c / size).cast("long")


def _levels_frame(sizes: list[float]) -> Column:
    """``array<struct<level, size>>`` literal, written as one SQL expression."""
    items = ", ".join(f"named_struct('level', {i}, 'size', CAST({s!r} AS DOUBLE))" for i, s in enumerate(sizes))
    return F.expr(f"array({items})")


def _size_of_level(sizes: list[float]) -> Column:
    """Cell size of the row's ``level``."""
    items = ", ".join(f"CAST({s!r} AS DOUBLE)" for s in sizes)
    return F.expr(f"element_at(array({items}), level + 1)")


def _neighbour_offsets() -> Column:
    """The 27 cell offsets around a cell, written as one SQL expression."""
    items = ", ".join(f"named_struct('dx', {a}, 'dy', {b}, 'dz', {c})" for a, b, c in _OFFSETS)
    return F.expr(f"array({items})")


def _targets_by_level(targets: DataFrame, sizes: list[float]) -> DataFrame:
    t = _with_xyz(targets, "t_lat", "t_lon", "t_")
    t = t.withColumn("_lvl", F.explode(_levels_frame(sizes)))
    return t.withColumns(
        {
            "level": F.col("_lvl.level"),
            "cx": _cell(F.col("t_x"), F.col("_lvl.size")),
            "cy": _cell(F.col("t_y"), F.col("_lvl.size")),
            "cz": _cell(F.col("t_z"), F.col("_lvl.size")),
        }
    ).drop("_lvl", "t_x", "t_y", "t_z")


def knn_candidates(
    queries: DataFrame,
    targets: DataFrame,
    group: str,
    k: int = 1,
    levels=LEVEL_MILES,
) -> DataFrame:
    """Candidate (query point, target) pairs that surely contain each query's k nearest groups.

    ``queries`` has distinct ``q_lat, q_lon``; ``targets`` has ``t_lat, t_lon`` and the
    ``group`` column (several targets may share a group and a point). Coordinates must be
    non-NULL. Returns ``q_lat, q_lon, <group>, t_lat, t_lon, distance_m`` for every target
    in the searched cells; every target within the k-th nearest group's distance plus
    ``TIE_MARGIN_MILES`` is among them.
    """
    sizes = _cell_sizes(levels)
    top = len(sizes) - 1
    by_level = _targets_by_level(targets, sizes)

    # 1. distinct groups per cell and level
    density = by_level.groupBy("level", "cx", "cy", "cz").agg(F.count_distinct(group).alias("groups"))

    # 2. finest level whose own cell already holds k groups
    q = _with_xyz(queries.select("q_lat", "q_lon"), "q_lat", "q_lon", "q_")
    own = q.withColumn("_lvl", F.explode(_levels_frame(sizes))).select(
        "q_lat",
        "q_lon",
        F.col("_lvl.level").alias("level"),
        _cell(F.col("q_x"), F.col("_lvl.size")).alias("cx"),
        _cell(F.col("q_y"), F.col("_lvl.size")).alias("cy"),
        _cell(F.col("q_z"), F.col("_lvl.size")).alias("cz"),
    )
    dens = own.join(density, ["level", "cx", "cy", "cz"], "left")
    plan = dens.groupBy("q_lat", "q_lon").agg(F.min(F.when(F.col("groups") >= k, F.col("level"))).alias("dense_level"))
    plan = _with_xyz(plan, "q_lat", "q_lon", "q_").withColumn(
        "level", F.least(F.coalesce(F.col("dense_level") + 1, F.lit(top)), F.lit(top))
    )

    # 3. the 27 cells around the query at the chosen level
    plan = plan.withColumn("_size", _size_of_level(sizes)).withColumn("_off", F.explode(_neighbour_offsets()))
    probes = plan.select(
        "q_lat",
        "q_lon",
        "level",
        (_cell(F.col("q_x"), F.col("_size")) + F.col("_off.dx")).alias("cx"),
        (_cell(F.col("q_y"), F.col("_size")) + F.col("_off.dy")).alias("cy"),
        (_cell(F.col("q_z"), F.col("_size")) + F.col("_off.dz")).alias("cz"),
    )
    pairs = probes.join(by_level, ["level", "cx", "cy", "cz"])
    return pairs.select(
        "q_lat",
        "q_lon",
        group,
        "t_lat",
        "t_lon",
        haversine_m("q_lat", "q_lon", "t_lat", "t_lon").alias("distance_m"),
    )


def within_radius(queries: DataFrame, targets: DataFrame, radius_miles: float) -> DataFrame:
    """All (query point, target) pairs at most ``radius_miles`` apart (unrounded miles).

    ``queries`` has ``q_lat, q_lon`` plus any key columns, ``targets`` ``t_lat, t_lon``
    plus any key columns; coordinates non-NULL. Output keeps all columns and adds
    ``distance_m``.
    """
    size = max(chord_for_miles(radius_miles) * (1 + 1e-9), 1e-9)
    if radius_miles * 1609 >= math.pi * 6_371_008.8:
        size = 2.0
    q = _with_xyz(queries, "q_lat", "q_lon", "q_")
    q = q.withColumn("_off", F.explode(_neighbour_offsets())).withColumns(
        {
            "cx": _cell(F.col("q_x"), size) + F.col("_off.dx"),
            "cy": _cell(F.col("q_y"), size) + F.col("_off.dy"),
            "cz": _cell(F.col("q_z"), size) + F.col("_off.dz"),
        }
    ).drop("_off", "q_x", "q_y", "q_z")
    t = _with_xyz(targets, "t_lat", "t_lon", "t_")
    t = t.withColumns(
        {"cx": _cell(F.col("t_x"), size), "cy": _cell(F.col("t_y"), size), "cz": _cell(F.col("t_z"), size)}
    ).drop("t_x", "t_y", "t_z")
    pairs = q.join(t, ["cx", "cy", "cz"]).drop("cx", "cy", "cz")
    pairs = pairs.withColumn("distance_m", haversine_m("q_lat", "q_lon", "t_lat", "t_lon"))
    return pairs.where(meters_to_miles("distance_m") <= F.lit(radius_miles))


def within_radii(queries: DataFrame, targets: DataFrame, radius_col: str = "radius_miles", levels=LEVEL_MILES) -> DataFrame:
    """Pairs of (query, target) at most the query's own radius apart (unrounded miles).

    ``queries`` has ``q_lat, q_lon`` and ``radius_col`` (NULL means unbounded) plus any
    keys; ``targets`` has ``t_lat, t_lon`` plus any keys. Each query searches the 27
    cells around it at the finest level whose cell exceeds its radius, so a query with a
    small radius touches only nearby targets.
    """
    sizes = _cell_sizes(levels)
    top = len(sizes) - 1
    by_level = _targets_by_level(targets, sizes)
    arc = F.col(radius_col) * F.lit(1609.0 / 6_371_008.8)
    need = F.when(arc >= F.lit(math.pi), F.lit(2.0)).otherwise(F.lit(2.0) * F.sin(arc / 2))
    fits = [F.when(F.lit(s) > need * F.lit(1 + 1e-9), F.lit(i)) for i, s in enumerate(sizes)]
    level = F.coalesce(F.least(*fits), F.lit(top)) if len(fits) > 1 else F.lit(top)
    q = _with_xyz(queries, "q_lat", "q_lon", "q_").withColumn(
        "level", F.when(F.col(radius_col).isNull(), F.lit(top)).otherwise(level)
    )
    q = q.withColumn("_size", _size_of_level(sizes)).withColumn("_off", F.explode(_neighbour_offsets()))
    q = q.withColumns(
        {
            "cx": _cell(F.col("q_x"), F.col("_size")) + F.col("_off.dx"),
            "cy": _cell(F.col("q_y"), F.col("_size")) + F.col("_off.dy"),
            "cz": _cell(F.col("q_z"), F.col("_size")) + F.col("_off.dz"),
        }
    ).drop("_off", "_size", "q_x", "q_y", "q_z")
    pairs = q.join(by_level, ["level", "cx", "cy", "cz"]).drop("level", "cx", "cy", "cz")
    pairs = pairs.withColumn("distance_m", haversine_m("q_lat", "q_lon", "t_lat", "t_lon"))
    return pairs.where(F.col(radius_col).isNull() | (meters_to_miles("distance_m") <= F.col(radius_col)))
