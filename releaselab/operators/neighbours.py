"""Recipes with the most similar process parameters, by exact distances.

1. Recipes with equal parameters share one point. A point keeps as many of its
   first codes as a recipe may need, however many recipes it stands for.
2. A polymer's points are sorted along a curve that keeps near points together,
   and cut into blocks of about equal size. Every point finds an upper bound for
   its farthest neighbour in its own block.
3. Boxes around blocks, around groups of ``FAN`` boxes, and so on form a tree.
   Pairs of boxes are followed from the top down while they are near enough, so
   blocks that can't hold a neighbour are never met.
4. A point visits those blocks only whose box is within its bound. The nearest
   recipes over all visits are its neighbours, with nothing left out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from releaselab.operators.series import positions_in_group
from releaselab.session import checkpoint_dir

PARAMETERS = ("polymer_conc_pct", "mixing_speed_rpm", "temperature_c", "drug_loading_pct")
#: Points in a block at most, and boxes under one box of the next level.
BLOCK, FAN = 256, 8
#: Distances are compared and returned with this many decimals.
DECIMALS = 9
_SLACK = 2 * 10.0 ** -DECIMALS
_LOW, _HIGH = [f"low_{p}" for p in PARAMETERS], [f"high_{p}" for p in PARAMETERS]


def _distances(a: np.ndarray, b: np.ndarray, spans: Sequence[float]) -> np.ndarray:
    """Distance of every row of ``a`` to every row of ``b``."""
    squares = sum((a[:, None, i] - b[None, :, i]) ** 2 / span ** 2 for i, span in enumerate(spans))
    return np.round(np.sqrt(squares), DECIMALS)


def _gap(low: Sequence[Column], high: Sequence[Column], other_low: Sequence[Column], other_high: Sequence[Column],
         spans: Sequence[float]) -> Column:
    """Smallest distance between two boxes."""
    return F.sqrt(sum(F.pow(F.greatest(F.lit(0.0), ol - h, lo - oh) / span, F.lit(2.0))
                      for lo, h, ol, oh, span in zip(low, high, other_low, other_high, spans, strict=True)))


def _blocks(recipes: DataFrame, lows: Sequence[float], spans: Sequence[float], codes: int, block: int) -> DataFrame:
    """Points of near parameters with their first codes, the bound of each point and the box around them."""
    key = ["polymer_id", *PARAMETERS]
    turn = F.row_number().over(Window.partitionBy(*key).orderBy("formulation_code"))
    points = (recipes.withColumn("turn", turn).where(F.col("turn") <= codes)
              .groupBy(*key).agg(F.sort_array(F.collect_list("formulation_code")).alias("codes")))
    # The curve's place interleaves the leading 8 bits of all parameters.
    cells = {f"cell_{i}": ((F.col(p) - low) / span * 255).cast("long")
             for i, (p, low, span) in enumerate(zip(PARAMETERS, lows, spans, strict=True))}
    place = sum(F.shiftleft(F.col(cell).bitwiseAND(F.lit(1 << bit)), (len(cells) - 1) * bit + i)
                for i, cell in enumerate(cells) for bit in range(8))
    points = positions_in_group(points.withColumns(cells).withColumn("place", place).drop(*cells), "polymer_id", ("place", *PARAMETERS))
    sizes = points.groupBy("polymer_id").agg(F.count(F.lit(1)).alias("size")).withColumn("blocks", F.ceil(F.col("size") / block))

    @F.pandas_udf("array<double>")
    def bounds(points: pd.Series, names: pd.Series) -> pd.Series:
        out = []
        for own, own_names in zip(points, names, strict=True):
            own, counts = np.stack(own), [len(n) for n in own_names]
            if sum(counts) < codes:
                out.append(np.full(len(own), np.inf))
            else:
                out.append(np.partition(np.repeat(_distances(own, own, spans), counts, axis=1), codes - 1, axis=1)[:, codes - 1])
        return pd.Series(out)

    return (points.join(sizes, "polymer_id").withColumn("node", F.expr("(position - 1) * blocks div size"))
            .groupBy("polymer_id", "node").agg(
                F.collect_list(F.array(*PARAMETERS)).alias("points"), F.collect_list("codes").alias("codes"),
                *[F.min(p).alias(c) for p, c in zip(PARAMETERS, _LOW, strict=True)],
                *[F.max(p).alias(c) for p, c in zip(PARAMETERS, _HIGH, strict=True)])
            .withColumn("bounds", bounds("points", "codes")).withColumn("far", F.array_max("bounds")).checkpoint())


def _near_blocks(blocks: DataFrame, spans: Sequence[float]) -> DataFrame:
    """Pairs of a polymer's blocks (``node``, ``other``) that may hold neighbours, with the other block's box."""
    levels = [blocks.select("polymer_id", "node", *_LOW, *_HIGH, "far")]
    last = blocks.agg(F.max("node")).first()[0] or 0
    while last:
        last //= FAN
        levels.append(levels[-1].groupBy("polymer_id", F.expr(f"node div {FAN}").alias("node")).agg(
            *[F.min(c).alias(c) for c in _LOW], *[F.max(c).alias(c) for c in _HIGH], F.max("far").alias("far")))

    box = [*_LOW, *_HIGH]
    pairs = levels.pop().select("polymer_id", "node", F.col("node").alias("other"), *[F.col(c).alias(f"other_{c}") for c in box])
    while levels:
        boxes = levels.pop()
        own = boxes.withColumn("above", F.expr(f"node div {FAN}"))
        others = boxes.select("polymer_id", F.col("node").alias("other"), F.expr(f"node div {FAN}").alias("other_above"),
                              *[F.col(c).alias(f"other_{c}") for c in box])
        gap = _gap(*([F.col(prefix + c) for c in side] for prefix in ("", "other_") for side in (_LOW, _HIGH)), spans)
        pairs = (pairs.select("polymer_id", F.col("node").alias("above"), F.col("other").alias("other_above"))
                 .join(own, ["polymer_id", "above"]).join(others, ["polymer_id", "other_above"])
                 .where(gap <= F.col("far") + _SLACK)
                 .select("polymer_id", "node", "other", *[f"other_{c}" for c in box]))
    return pairs


def similar_recipes(formulations: DataFrame, k: int = 5, block: int = BLOCK) -> DataFrame:
    """The ``k`` recipes of the same polymer nearest to each recipe by process parameters; ties by code.

    Every parameter counts in shares of its range over all recipes. A polymer with
    fewer other recipes gives all of them.
    """
    checkpoint_dir(formulations.sparkSession)
    recipes = formulations.select("formulation_code", "polymer_id", *[F.col(p).cast("double").alias(p) for p in PARAMETERS])
    ends = recipes.agg(*[F.min(p) for p in PARAMETERS], *[F.max(p) for p in PARAMETERS]).first()
    lows = [low or 0.0 for low in ends[:len(PARAMETERS)]]
    # A parameter without range never differs, so any span will do.
    spans = [((high or 0.0) - low) or 1.0 for low, high in zip(lows, ends[len(PARAMETERS):], strict=True)]
    codes = k + 1  # a recipe is the first neighbour of its own point

    blocks = _blocks(recipes, lows, spans, codes, max(block, 4 * codes))
    other_box = [[F.col(f"other_{c}") for c in side] for side in (_LOW, _HIGH)]

    def may_find(point: Column) -> Column:
        at = [point["points"][i] for i in range(len(PARAMETERS))]
        return _gap(at, at, *other_box, spans) <= point["bounds"] + _SLACK

    visits = (_near_blocks(blocks, spans).join(blocks.select("polymer_id", "node", "points", "bounds"), ["polymer_id", "node"])
              .select("polymer_id", F.col("other").alias("node"), F.filter(F.arrays_zip("points", "bounds"), may_find)["points"].alias("visitors"))
              .where(F.size("visitors") > 0)
              .join(blocks.select("polymer_id", "node", "points", "codes"), ["polymer_id", "node"]))

    def nearest(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for polymer, visitors, points, names in zip(batch.polymer_id, batch.visitors, batch.points, batch.codes, strict=True):
                visitors, flat = np.stack(visitors), np.concatenate(names)
                by_code = np.argsort(flat, kind="stable")
                found = np.repeat(_distances(visitors, np.stack(points), spans), [len(n) for n in names], axis=1)[:, by_code]
                first = np.argsort(found, axis=1, kind="stable")[:, :codes]
                out = pd.DataFrame(np.repeat(visitors, first.shape[1], axis=0), columns=PARAMETERS)
                yield out.assign(polymer_id=polymer, similar_code=flat[by_code][first].ravel(),
                                 distance=np.take_along_axis(found, first, axis=1).ravel())

    schema = ", ".join([*(f"{p} double" for p in PARAMETERS), "polymer_id long", "similar_code string", "distance double"])
    found = visits.select("polymer_id", "visitors", "points", "codes").mapInPandas(nearest, schema)
    key = ["polymer_id", *PARAMETERS]
    order = ("distance", "similar_code")
    found = found.withColumn("turn", F.row_number().over(Window.partitionBy(*key).orderBy(*order))).where(F.col("turn") <= codes)
    rank = F.row_number().over(Window.partitionBy("formulation_code").orderBy(*order)).cast("bigint")
    return (recipes.join(found, key).where("formulation_code != similar_code").withColumn("similarity_rank", rank)
            .where(F.col("similarity_rank") <= k).select("formulation_code", "similarity_rank", "similar_code", "distance"))
