"""Rankings of entities by predicted change, and the picks at either end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.operators.panel import ENTITY
from panelspark.operators.ranking import ends, global_rank



def _asc():
    return [F.col("change").asc(), F.col(ENTITY).asc()]


def _desc():
    return [F.col("change").desc(), F.col(ENTITY).desc()]


def sort_by_change(changes: DataFrame) -> DataFrame:
    """All rows with `change_rank` 1..n by change ascending, ties by entity, in that order."""
    ranked = global_rank(changes, _asc(), "change_rank")
    return ranked.select("change_rank", ENTITY, "last_value", "predicted", "change") \
                 .orderBy(*_asc())


def extreme_entities(changes: DataFrame, k: int = 2) -> DataFrame:
    """The k smallest and k largest changes ('smallest' and 'largest', rank 1 most extreme)."""
    picked = ends(changes, _asc(), _desc(), k, "smallest", "largest")
    return picked.select("side", "rank", ENTITY, "last_value", "predicted", "change")


def nth_extremes(extremes: DataFrame, n: int = 2) -> DataFrame:
    """The rank-n row of each side of `extreme_entities`."""
    return extremes.filter(F.col("rank") == n).drop("rank")


def picked_entities(extremes: DataFrame) -> DataFrame:
    """The distinct entities found on either side (at most 2k rows)."""
    return extremes.select(ENTITY).distinct()


def keep_entities(rows: DataFrame, picks: DataFrame) -> DataFrame:
    """Rows of the picked entities only; a pick on both sides counts once.

    The picks are a top-k result, so broadcasting them is bounded by 2k rows.
    """
    return rows.join(F.broadcast(picks.select(ENTITY).distinct()), ENTITY, "left_semi")
