"""Disclosure control: a population table that reveals no single enterprise.

A hidden figure can be worked out if the totals leave one possible value for it.
Take regions and divisions (with 'all' among both) as points and each hidden cell
as a line between its region and its division: every total ties together the
lines of one point. A hidden figure is then fixed exactly if its line lies on no
circle of lines, so each sensitive cell needs a circle of hidden cells.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regloom.operators.statistics import industry_division, with_subtotals

FIGURES = ("enterprises", "employment", "ent_turnover")


def lines_off_circles(lines: list[tuple]) -> set[tuple]:
    """The lines (pairs of points) that lie on no circle of ``lines``."""
    near = defaultdict(list)
    for a, b in lines:
        near[a].append(b)
        near[b].append(a)
    parent, order = {}, []
    for root in near:
        if root not in parent:
            parent[root] = None
            reached = [root]
            for point in reached:
                for other in near[point]:
                    if other not in parent:
                        parent[other] = point
                        reached.append(other)
            order += reached
    # Each line outside the tree closes a circle and marks its two ends with a bit of
    # its own. Below a tree line, the bits of circles that don't pass it cancel out.
    marks = dict.fromkeys(near, 0)
    for i, (a, b) in enumerate(lines):
        if parent[a] != b and parent[b] != a:
            marks[a] ^= 1 << i
            marks[b] ^= 1 << i
    off = set()
    for point in reversed(order):
        above = parent[point]
        if above is not None:
            marks[above] ^= marks[point]
            if not marks[point]:
                off |= {(point, above), (above, point)}
    return off.intersection(lines)


def _forest(lines: list[tuple]) -> list[tuple]:
    """The lines that join points not joined by earlier ones."""
    label, members, kept = {}, {}, []
    for line in lines:
        for point in line:
            if point not in label:
                label[point], members[point] = point, [point]
        a, b = sorted((label[p] for p in line), key=lambda root: len(members[root]))
        if a != b:
            for point in members[a]:
                label[point] = b
            members[b] += members.pop(a)
            kept.append(line)
    return kept


def hidden_cells(cells: pd.DataFrame) -> pd.DataFrame:
    """``cells`` with column hidden: the sensitive ones, and the others that protect them.

    Cells with few enterprises are hidden first, and none is hidden needlessly.
    """
    cells = cells.sort_values(["enterprises", "region", "division"], ignore_index=True)
    lines = [(("region", r), ("division", d)) for r, d in zip(cells["region"], cells["division"])]
    sensitive = {line for line, s in zip(lines, cells["sensitive"]) if s}
    # Two forests hold a circle for each cell that has one in the whole table.
    by_size = [x for x in lines if x in sensitive] + [x for x in lines if x not in sensitive]
    first = set(_forest(by_size))
    chosen = sensitive | first | set(_forest([x for x in by_size if x not in first]))
    hidden = [x for x in lines if x in chosen]
    for line in reversed(lines):
        if line in chosen and line not in sensitive:
            rest = [x for x in hidden if x != line]
            if sensitive.isdisjoint(lines_off_circles(rest)):
                hidden = rest
    kept = set(hidden)
    return cells.assign(hidden=[x in kept for x in lines])


def safe_population_table(enterprises: DataFrame, least: int = 3, share: int = 80) -> DataFrame:
    """Enterprises, employment and turnover by region and division, safe to publish.

    A cell is sensitive if it has fewer than ``least`` enterprises, or if one holds
    over ``share`` percent of its employment or turnover. Hidden cells have null
    figures; no sensitive figure follows from the shown ones by adding and
    subtracting. Which cells to hide is decided in one task: the table has one row
    per region and division, however many enterprises there are.
    """
    measures = FIGURES[1:]
    size = {c: F.abs(F.coalesce(c, F.lit(0))) for c in measures}
    cells = enterprises.groupBy("region", industry_division("sic07").alias("division")).agg(
        F.count(F.lit(1)).alias("enterprises"), *[F.sum(c).alias(c) for c in measures],
        *[F.max(size[c]).alias(f"top_{c}") for c in measures], *[F.sum(size[c]).alias(f"all_{c}") for c in measures])
    table = with_subtotals(cells, *[F.sum(c).alias(c) for c in FIGURES],
                           *[F.max(f"top_{c}").alias(f"top_{c}") for c in measures],
                           *[F.sum(f"all_{c}").alias(f"all_{c}") for c in measures])
    sensitive = F.col("enterprises") < least
    for c in measures:
        sensitive |= F.col(f"top_{c}").cast("decimal(38,0)") * 100 > F.col(f"all_{c}").cast("decimal(38,0)") * share
    judged = table.select("region", "division", sensitive.alias("sensitive"), *FIGURES)
    hidden = judged.select("region", "division", "sensitive", "enterprises").groupBy().applyInPandas(
        hidden_cells, "region string, division string, sensitive boolean, enterprises bigint, hidden boolean")
    return judged.join(hidden.select("region", "division", "hidden"), ["region", "division"]).select(
        "region", "division", "sensitive", "hidden", *[F.when(~F.col("hidden"), F.col(c)).alias(c) for c in FIGURES])
