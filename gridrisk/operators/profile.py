"""Profiles of a table: column info, numeric summaries, quantiles, correlations.

Counts, moments, extremes and co-moments are single-pass aggregates with
map-side combining.  Exact quantiles order the distinct values with their counts
across the cluster (``running_totals``), so no task holds a whole column or all
copies of a value; the approximate variant uses ``percentile_approx`` in the same
single pass as the moments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridrisk.operators.cases import is_numeric
from gridrisk.operators.ordering import running_totals
from gridrisk.session import materialize, sized_broadcast

QUARTILES = (0.25, 0.5, 0.75)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in exclude]


def _clean(c: str) -> F.Column:
    v = F.col(c).cast("double")
    return F.when(F.isnan(v), F.lit(None)).otherwise(v)


def _present(field: T.StructField) -> F.Column:
    c = F.col(field.name)
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        return F.count(F.when(~F.isnan(c), c))
    return F.count(c)


def table_info(df: DataFrame) -> DataFrame:
    """Per column: Spark type name, 0-based position, non-missing values, table rows."""
    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[_present(f).alias(f"_c{i}") for i, f in enumerate(fields)])
    stack = ", ".join(f"'{_sql_str(f.name)}', '{f.dataType.simpleString()}', {i}, _c{i}" for i, f in enumerate(fields))
    return wide.selectExpr(
        f"stack({len(fields)}, {stack}) AS (column_name, data_type, position, non_null)", "_rows AS rows"
    ).select("column_name", "data_type", F.col("position").cast("int"), F.col("non_null").cast("long"),
             F.col("rows").cast("long"))


def _sql_str(s: str) -> str:
    return s.replace("\\", "\\\\").replace("'", "\\'")


def long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value) for every non-missing value of the given numeric columns."""
    parts = ", ".join(f"'{_sql_str(c)}', `_v{i}`" for i, c in enumerate(columns))
    wide = df.select(*[_clean(c).alias(f"_v{i}") for i, c in enumerate(columns)])
    return wide.selectExpr(f"stack({len(columns)}, {parts}) AS (column_name, value)").filter(
        F.col("value").isNotNull())


def exact_quantiles(values: DataFrame, probabilities: Sequence[float] = QUARTILES) -> DataFrame:
    """(column_name, p, quantile): linear interpolation between order statistics.

    ``values`` is (column_name, value) without missing values.  The value at
    rank h = p (n - 1) is ``v[floor(h)] + (h - floor(h)) (v[ceil(h)] - v[floor(h)])``.
    Each distinct value is counted first and then covers a run of ranks, so a
    value that most rows share is one row when the values are ordered.
    """
    counted = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    placed = running_totals(counted, "n", order_by=["value"], group_by=["column_name"])
    placed = materialize(placed)
    probs = F.explode(F.array(*[F.lit(float(p)) for p in probabilities])).alias("p")
    sizes = placed.groupBy("column_name").agg(F.sum("n").alias("size")).select("column_name", "size", probs)
    wanted = sizes.select("column_name", "p", (F.col("p") * (F.col("size") - 1)).alias("h"))
    # One row for each column and probability.
    ranks = placed.join(F.broadcast(wanted), "column_name")
    at = lambda rank: F.max(F.when((F.col("before") <= rank) & (rank < F.col("before") + F.col("n")), F.col("value")))
    ends = ranks.groupBy("column_name", "p", "h").agg(at(F.floor("h")).alias("lo"), at(F.ceil("h")).alias("hi"))
    return ends.select("column_name", "p", (F.col("lo") + (F.col("h") - F.floor("h")) * (F.col("hi") - F.col("lo"))).alias("quantile"))


def column_pilots(df: DataFrame, columns: Sequence[str]) -> list[float | None]:
    """The minimum of each column, used to centre values before taking moments.

    Values such as 16-digit identifiers lose every fractional digit of a
    running mean in double precision; moments of ``x - min`` keep them.
    """
    row = df.agg(*[F.min(_clean(c)).alias(f"p{i}") for i, c in enumerate(columns)]).first()
    return [row[f"p{i}"] for i in range(len(columns))]


def _shifted(c: str, pilot: float | None) -> F.Column:
    return _clean(c) - F.lit(float(pilot if pilot is not None else 0.0))


def _moments(df: DataFrame, columns: Sequence[str], approx_accuracy: int | None) -> DataFrame:
    pilots = column_pilots(df, columns)
    aggs = []
    for i, c in enumerate(columns):
        v, d, p0 = _clean(c), _shifted(c, pilots[i]), F.lit(float(pilots[i] or 0.0))
        aggs += [F.count(v).alias(f"n{i}"), (p0 + F.avg(d)).alias(f"m{i}"), F.stddev_samp(d).alias(f"s{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
        if approx_accuracy:
            aggs.append(F.percentile_approx(v, list(QUARTILES), approx_accuracy).alias(f"q{i}"))
    wide = df.agg(*aggs)
    if approx_accuracy:
        parts = ", ".join(
            f"'{_sql_str(c)}', n{i}, m{i}, s{i}, lo{i}, q{i}[0], q{i}[1], q{i}[2], hi{i}" for i, c in enumerate(columns))
        names = "(column_name, count, mean, std, min, q25, q50, q75, max)"
    else:
        parts = ", ".join(f"'{_sql_str(c)}', n{i}, m{i}, s{i}, lo{i}, hi{i}" for i, c in enumerate(columns))
        names = "(column_name, count, mean, std, min, max)"
    return wide.selectExpr(f"stack({len(columns)}, {parts}) AS {names}")


def describe_numeric(df: DataFrame, approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each numeric column.

    Missing values (NULL, NaN) are skipped.  Exact quartiles interpolate; with
    ``approximate`` they are column values within 1/accuracy of the exact rank.
    """
    columns = numeric_columns(df)
    if approximate:
        out = _moments(df, columns, accuracy)
    else:
        stats = _moments(df, columns, None)
        q = exact_quantiles(long_values(df, columns))
        quartiles = q.groupBy("column_name").agg(
            *[F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(name)
              for p, name in zip(QUARTILES, ("q25", "q50", "q75"))])
        out = stats.join(sized_broadcast(quartiles), "column_name", "left")
    return out.select("column_name", F.col("count").cast("long"), *[F.col(c).cast("double") for c in
                      ("mean", "std", "min", "q25", "q50", "q75", "max")])


def exact_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, median) for each listed column with at least one value."""
    q = exact_quantiles(long_values(df, columns), (0.5,))
    return q.select("column_name", F.col("quantile").alias("median"))


def approx_medians(df: DataFrame, columns: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """(column_name, median) within 1/accuracy of the middle rank, one pass."""
    wide = df.agg(*[F.percentile_approx(_clean(c), 0.5, accuracy).alias(f"_m{i}") for i, c in enumerate(columns)])
    parts = ", ".join(f"'{_sql_str(c)}', `_m{i}`" for i, c in enumerate(columns))
    return wide.selectExpr(f"stack({len(columns)}, {parts}) AS (column_name, median)").filter(
        F.col("median").isNotNull()).select("column_name", F.col("median").cast("double"))


def correlation_matrix(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns.

    Each pair uses the rows where both values are present.  A pair with fewer
    than two such rows, or a constant column over them, gives NULL.
    """
    columns = list(columns) if columns is not None else numeric_columns(df)
    if len(columns) < 2:
        raise ValueError("correlation needs at least two numeric columns")
    pilots = column_pilots(df, columns)
    cleaned = df.select(*[_shifted(c, pilots[i]).alias(f"_x{i}") for i, c in enumerate(columns)])
    aggs = []
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    for i, j in pairs:
        x, y = F.col(f"_x{i}"), F.col(f"_x{j}")
        aggs += [F.regr_sxy(y, x).alias(f"sxy_{i}_{j}"), F.regr_sxx(y, x).alias(f"sxx_{i}_{j}"),
                 F.regr_syy(y, x).alias(f"syy_{i}_{j}")]
    wide = cleaned.agg(*aggs)
    exprs = []
    for i, j in pairs:
        r = f"try_divide(sxy_{i}_{j}, sqrt(sxx_{i}_{j} * syy_{i}_{j}))"
        if i == j:
            r = f"CASE WHEN {r} IS NULL THEN NULL ELSE 1.0D END"
        exprs.append((columns[i], columns[j], r))
        if i != j:
            exprs.append((columns[j], columns[i], r))
    parts = ", ".join(f"'{_sql_str(a)}', '{_sql_str(b)}', {r}" for a, b, r in exprs)
    return wide.selectExpr(f"stack({len(exprs)}, {parts}) AS (col_a, col_b, corr)").select(
        "col_a", "col_b", F.col("corr").cast("double"))
