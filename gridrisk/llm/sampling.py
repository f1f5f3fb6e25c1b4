"""Bounded samples of labelled rows, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label: str, id_col: str, per_label: int, seed: int = 11) -> tuple[DataFrame, dict]:
    """About ``per_label`` random rows of each label, or all where there are fewer, and each label's size.

    Rows are drawn by a hash of their id, or of all their values where the id is
    missing, so the same table gives the same sample.
    Rows without a label are left out.  The number of rows returned is bounded by
    the labels times ``per_label`` and a spread of a few per cent.
    """
    rows = rows.where(F.col(label).isNotNull())
    sizes = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    drawn_by = F.when(F.col(id_col).isNotNull(), F.xxhash64(id_col, F.lit(seed))).otherwise(F.xxhash64(*rows.columns, F.lit(seed)))
    draw = F.pmod(drawn_by, F.lit(1 << 30)) / float(1 << 30)
    taken = F.lit(False)
    for value, size in sizes.items():
        taken |= (F.col(label) == F.lit(value)) & (draw < per_label / size)
    return rows.where(taken), sizes
