"""Survey design on the register: how many units to draw, and how to weight them.

Spark reads and groups the reporting units. What is left to solve has one row per
industry division, or per division and region, at any size of the register, and
is solved in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regloom.functions.text import whole_number
from regloom.operators.statistics import drawn_units, sampling_frame
from regloom.sources.tables import written_step


def smallest_sizes(units: np.ndarray, variance: np.ndarray, allowed: float) -> np.ndarray:
    """Sample sizes with the smallest sum whose total has at most the ``allowed`` sampling variance.

    One more unit in a division with n of them lowers the variance by
    spread / (n * (n + 1)), ever less as n grows. So the best sizes take every
    step that gains more than some limit, and a few that gain just as much.
    """
    spread = units.astype(float) ** 2 * variance
    least = np.minimum(units, 2)

    def sizes(limit: float) -> np.ndarray:
        n = np.floor(0.5 + np.sqrt(0.25 + spread / limit))
        return np.clip(n, least, units).astype("int64")

    def fits(n: np.ndarray) -> bool:
        return (spread * (1 / n - 1 / units)).sum() <= allowed

    if fits(least):
        return least
    high = spread.max()  # above every gain: the least sizes
    low = high / 2
    while not fits(sizes(low)):
        low /= 2
    while low < (middle := (low + high) / 2) < high:
        low, high = (middle, high) if fits(sizes(middle)) else (low, middle)
    n = sizes(high)
    while not fits(n):
        n[np.argmax(np.where(n < units, spread / (n * (n + 1.0)), -1))] += 1
    return n


def sample_allocation(reporting_units: DataFrame, error: float = 0.05) -> DataFrame:
    """How many reporting units to draw in each industry division to estimate total employment.

    The standard error of the total is at most ``error`` of it, with the fewest
    units in all and at least two in a division, if it has them. Employment that is
    no whole number from 0 on counts as 0.
    """
    def allocate(divisions: pd.DataFrame) -> pd.DataFrame:
        allowed = (error * float(divisions["employment"].sum())) ** 2
        n = smallest_sizes(divisions["units"].to_numpy(), divisions["variance"].to_numpy(), allowed)
        return divisions.assign(sample_size=n, total_size=n.sum())

    employment = F.coalesce(whole_number("employment", signed=False), F.lit(0))
    divisions = sampling_frame(reporting_units).select("division", employment.alias("employment")).groupBy("division").agg(
        F.count(F.lit(1)).alias("units"), F.sum("employment").alias("employment"),
        F.when(F.count(F.lit(1)) > 1, F.var_samp("employment")).otherwise(0.0).alias("variance"))
    return divisions.groupBy().applyInPandas(
        allocate, "division string, units bigint, employment bigint, variance double, sample_size bigint, total_size bigint")


def can_share_out(supply: list[int], demand: list[int], cells: list[tuple[int, int]]) -> bool:
    """Whether amounts from 0 on in ``cells`` (row, column) can add up to each row's supply and column's demand."""
    if min([*supply, *demand], default=0) < 0 or sum(supply) != sum(demand):
        return False
    given, left = dict.fromkeys(cells, 0), list(demand)
    columns = [[j for i, j in cells if i == row] for row in range(len(supply))]
    rows = [[i for i, j in cells if j == column] for column in range(len(demand))]
    for row, amount in enumerate(supply):
        while amount:
            # Look for a column with demand left; rows in the way move what they gave elsewhere.
            reached, giver, moves_from = [row], {}, {row: None}
            for i in reached:
                for j in columns[i]:
                    if j not in giver:
                        giver[j] = i
                        for other in rows[j]:
                            if other not in moves_from and given[other, j]:
                                moves_from[other] = j
                                reached.append(other)
            column = next((j for j in giver if left[j]), None)
            if column is None:
                return False
            more, less, j = [], [], column
            while j is not None:
                more.append((giver[j], j))
                j = moves_from[giver[j]]
                if j is not None:
                    less.append((more[-1][0], j))
            step = min([amount, left[column], *[given[cell] for cell in less]])
            for cell in more:
                given[cell] += step
            for cell in less:
                given[cell] -= step
            left[column] -= step
            amount -= step
    return True


def fitted(start: np.ndarray, row_sums: np.ndarray, column_sums: np.ndarray) -> np.ndarray:
    """``start`` times one factor per row and one per column, so that it has the given sums.

    Iterative proportional fitting, with a Newton step wherever that comes closer.
    Such factors must exist.
    """
    def scaled(logs: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        table = start * np.exp(logs - logs.max())
        table *= (row_sums / table.sum(axis=1))[:, None]
        sums = table.sum(axis=0)
        return table, sums, np.abs(sums / column_sums - 1).max()

    logs = np.zeros(len(column_sums))
    table, sums, gap = scaled(logs)
    while gap > 1e-10:
        slope = np.diag(sums) - table.T @ (table / row_sums[:, None])
        with np.errstate(all="ignore"):
            newton = logs + np.linalg.lstsq(slope, column_sums - sums, rcond=None)[0]
            ahead = scaled(newton)
        if ahead[2] < gap / 2:
            logs, (table, sums, gap) = newton, ahead
        else:
            logs = logs + np.log(column_sums / sums)
            table, sums, gap = scaled(logs)
    return table


def cell_weights(cells: pd.DataFrame) -> pd.DataFrame:
    """The weight of a drawn unit in each division and region, null if no weights meet all targets.

    ``cells`` has the numbers of units and of drawn ones. Regions without a drawn
    unit have no target; those of the others grow by one factor to make up for it.
    """
    units = cells.pivot(index="division", columns="region", values="units").fillna(0)
    drawn = cells.pivot(index="division", columns="region", values="drawn").fillna(0)
    met = drawn.columns[drawn.sum() > 0]
    division_units, region_units = units.sum(axis=1), units[met].sum()
    drawn = drawn[met]
    start = division_units / drawn.sum(axis=1)
    rows, columns = (x.tolist() for x in np.nonzero(drawn.to_numpy()))
    # In whole numbers: all targets times the units of the regions that are met, and
    # times the number of cells, so that one unit of each cell's weight can be set aside.
    scale, whole, known = len(rows), int(division_units.sum()), int(region_units.sum())
    supply = [int(n) * known * scale - rows.count(i) for i, n in enumerate(division_units)]
    demand = [int(n) * whole * scale - columns.count(j) for j, n in enumerate(region_units)]
    weights = np.full(drawn.shape, np.nan)
    if can_share_out(supply, demand, list(zip(rows, columns))):
        table = fitted(drawn.to_numpy() * start.to_numpy()[:, None], division_units.to_numpy(),
                       region_units.to_numpy() * (whole / known))
        weights = table / np.where(drawn > 0, drawn, np.nan)
    return pd.DataFrame({
        "division": drawn.index[rows], "region": drawn.columns[columns], "start_weight": start.to_numpy()[rows],
        "weight": weights[rows, columns]})


def calibrated_weights(reporting_units: DataFrame, start: str = "0.5", size: int = 10) -> tuple[DataFrame, DataFrame]:
    """Weights for the survey sample, and the regions that they can't reproduce.

    The weights of the drawn units add up to the number of units in each division
    and in each region. Regions with units but without a drawn one are returned as
    (region, units).
    """
    frame = sampling_frame(reporting_units).withColumn("region", F.coalesce("region", F.lit("")))
    drawn = written_step(drawn_units(frame, start, size).select("row_key", "rurn", "division", "region"), "drawn-units")
    by_cell = ("division", "region")
    cells = written_step(
        frame.groupBy(*by_cell).agg(F.count(F.lit(1)).alias("units"))
        .join(drawn.groupBy(*by_cell).agg(F.count(F.lit(1)).alias("drawn")), list(by_cell), "left").fillna(0, ["drawn"]),
        "frame-and-sample")
    weights = cells.groupBy().applyInPandas(
        cell_weights, "division string, region string, start_weight double, weight double")
    undrawn = cells.groupBy("region").agg(F.sum("units").alias("units"), F.sum("drawn").alias("drawn")).where(
        "drawn = 0").select("region", "units")
    return drawn.join(weights, list(by_cell)).select(
        "row_key", "rurn", "division", "region", "start_weight", "weight"), undrawn
