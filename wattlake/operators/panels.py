"""Dashboard panels as one table of figures."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_NUMBERS = ("row_id",)  # whole numbers that name a row and measure nothing


def _label(name: str, kind: str) -> Column:
    layout = {"timestamp": "yyyy-MM-dd HH:mm:ss", "date": "yyyy-MM-dd"}.get(kind)
    return F.date_format(name, layout) if layout else F.col(name).cast("string")


def panel_figures(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Every figure of the panels: panel, labels, measure, value.

    A panel's whole and floating numbers are its measures, one row each; its other
    columns are the row's labels, as text.  Rows of a panel without measures, such as a picker, have a null measure.
    """
    parts = []
    for name, panel in panels.items():
        measures = [c for c, kind in panel.dtypes if kind in ("double", "bigint") and c not in ROW_NUMBERS]
        labels = [_label(c, kind) for c, kind in panel.dtypes if c not in measures]
        values = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in measures]
        figures = F.array(*values).cast("array<struct<measure:string,value:double>>")
        parts.append(panel.select(F.lit(name).alias("panel"), F.array(*labels).cast("array<string>").alias("labels"),
                                  F.explode_outer(figures).alias("figure")).select("panel", "labels", "figure.*"))
    return reduce(DataFrame.unionByName, parts)
