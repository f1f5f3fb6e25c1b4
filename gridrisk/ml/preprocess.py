"""Feature preprocessing fitted with SQL aggregates, applied by built-in stages.

Numeric columns are median-imputed and standardised (population std, scale 1
for a constant column); categorical columns are mode-imputed and one-hot
encoded with one slot per category in code point order, an unseen value
encoding as all zeros.  Columns with no value at fit time are dropped.

Fitting is distributed: medians come from a cluster-wide sort, modes and
categories from grouped counts.  Each category's slot stays in a table, which rows
are joined with, so columns with very many different texts never pass through the
driver.  The other statistics, a few for each column, are frozen as literals into
built-in pipeline stages.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrisk.ml.forest import Forest
from gridrisk.operators.cases import is_numeric
from gridrisk.operators.ordering import ordered_positions
from gridrisk.operators.profile import approx_medians, exact_medians
from gridrisk.session import DEFAULT_BROADCAST_BYTES, materialize, measured_bytes

FEATURES_COL = "features"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _double_literal(x: float) -> str:
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def split_roles(df: DataFrame, columns: Sequence[str]) -> tuple[list[str], list[str]]:
    """(numeric, categorical) feature columns, in the given order."""
    types = {f.name: f.dataType for f in df.schema.fields}
    numeric = [c for c in columns if is_numeric(types[c])]
    categorical = [c for c in columns if not is_numeric(types[c])]
    return numeric, categorical


def _clean_number(c: str) -> F.Column:
    v = F.col(c).cast("double")
    return F.when(F.isnan(v), F.lit(None)).otherwise(v)


def fit_medians(df: DataFrame, numeric: Sequence[str], approximate: bool = False) -> DataFrame:
    """(column_name, median) of each numeric column that has a value."""
    if not numeric:
        return df.sparkSession.createDataFrame([], "column_name string, median double")
    return approx_medians(df, numeric) if approximate else exact_medians(df, numeric)


def fit_scaling(df: DataFrame, medians: dict[str, float]) -> DataFrame:
    """(column_name, mean, std, scale) of the median-imputed columns.

    Moments are taken of ``x - median``, which keeps precision for large
    magnitudes; std divides by n; scale is 1 where std is 0.
    """
    spark = df.sparkSession
    names = list(medians)
    if not names:
        return spark.createDataFrame([], "column_name string, mean double, std double, scale double")
    aggs = []
    for i, c in enumerate(names):
        d = F.coalesce(_clean_number(c), F.lit(medians[c])) - F.lit(medians[c])
        aggs += [F.avg(d).alias(f"m{i}"), F.stddev_pop(d).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    rows = []
    for i, c in enumerate(names):
        mean = medians[c] + row[f"m{i}"]
        std = row[f"s{i}"]
        rows.append((c, mean, std, std if std != 0 else 1.0))
    return spark.createDataFrame(rows, "column_name string, mean double, std double, scale double")


def categorical_values(df: DataFrame, categorical: Sequence[str]) -> DataFrame:
    """(column_name, value) for every non-NULL categorical value, as text."""
    parts = ", ".join(f"{_sql_literal(c)}, CAST({_quote(c)} AS STRING)" for c in categorical)
    return df.selectExpr(f"stack({len(categorical)}, {parts}) AS (column_name, value)").filter(
        F.col("value").isNotNull())


def fit_modes(df: DataFrame, categorical: Sequence[str]) -> DataFrame:
    """(column_name, mode, count): most frequent value, ties to the smallest in code point order."""
    spark = df.sparkSession
    if not categorical:
        return spark.createDataFrame([], "column_name string, mode string, count bigint")
    counts = categorical_values(df, categorical).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("column_name").agg(
        F.min_by(F.struct("value", "n"), F.struct((-F.col("n")).alias("neg"), F.col("value"))).alias("best"))
    return best.select("column_name", F.col("best.value").alias("mode"), F.col("best.n").alias("count"))


def fit_categories(df: DataFrame, modes: dict[str, str]) -> DataFrame:
    """(column_name, category, slot): distinct mode-imputed values ranked in code point order."""
    spark = df.sparkSession
    names = list(modes)
    if not names:
        return spark.createDataFrame([], "column_name string, category string, slot int")
    filled = df.select(*[F.coalesce(F.col(c).cast("string"), F.lit(modes[c])).alias(c) for c in names])
    distinct = categorical_values(filled, names).distinct().withColumnRenamed("value", "category")
    ranked = ordered_positions(distinct, order_by=["category"], group_by=["column_name"], name="slot")
    return ranked.select("column_name", "category", F.col("slot").cast("int"))


@dataclass
class CategorySlots:
    """The one-hot slots of the categorical columns, in vector order."""

    #: column_name, category, slot
    table: DataFrame
    #: What a missing value of each column counts as.
    modes: dict[str, str]
    #: How many slots each column has.
    sizes: dict[str, int]

    def index(self, rows: DataFrame) -> DataFrame:
        """Add each column's imputed text ``__cat_i`` and its slot ``__code_i``; an unseen text gets the number behind the last."""
        small = bool(self.sizes) and measured_bytes(self.table) <= DEFAULT_BROADCAST_BYTES
        for i, (c, mode) in enumerate(self.modes.items()):
            slots = self.table.where(F.col("column_name") == c).select(F.col("category").alias(_cat_col(i)), F.col("slot").alias("__slot"))
            filled = rows.withColumn(_cat_col(i), F.coalesce(F.col(_quote(c)).cast("string"), F.lit(mode)))
            joined = filled.join(F.broadcast(slots) if small else slots, _cat_col(i), "left")
            rows = joined.withColumn(_code_col(i), F.coalesce("__slot", F.lit(self.sizes[c])).cast("double")).drop("__slot")
        return rows


@dataclass
class FittedPreprocessing:
    """Statistics of a fitted preprocessing, in vector order."""

    numeric: list[str]
    categorical: list[str]
    medians: dict[str, float]
    means: dict[str, float]
    scales: dict[str, float]
    slots: CategorySlots
    dropped: list[str] = field(default_factory=list)


def fit_preprocessing(df: DataFrame, feature_columns: Sequence[str], approximate_medians: bool = False
                      ) -> FittedPreprocessing:
    """Fit every statistic on ``df``; all-missing columns are dropped."""
    numeric, categorical = split_roles(df, feature_columns)
    medians = {r["column_name"]: r["median"] for r in fit_medians(df, numeric, approximate_medians).collect()}
    scaling = {r["column_name"]: (r["mean"], r["scale"]) for r in fit_scaling(df, medians).collect()}
    found = {r["column_name"]: r["mode"] for r in fit_modes(df, categorical).collect()}
    modes = {c: found[c] for c in categorical if c in found}
    table = materialize(fit_categories(df, modes))
    sizes = {r["column_name"]: r["count"] for r in table.groupBy("column_name").count().collect()}
    kept_numeric = [c for c in numeric if c in medians]
    dropped = [c for c in feature_columns if c not in kept_numeric and c not in modes]
    return FittedPreprocessing(
        numeric=kept_numeric, categorical=list(modes), medians=medians,
        means={c: scaling[c][0] for c in kept_numeric}, scales={c: scaling[c][1] for c in kept_numeric},
        slots=CategorySlots(table, modes, sizes), dropped=dropped)


def _num_col(i: int) -> str:
    return f"__num_{i}"


def _cat_col(i: int) -> str:
    return f"__cat_{i}"


def _code_col(i: int) -> str:
    return f"__code_{i}"


def _scaled(fit: FittedPreprocessing, c: str) -> str:
    value = f"CAST({_quote(c)} AS DOUBLE)"
    clean = f"CASE WHEN isnan({value}) THEN NULL ELSE {value} END"
    return (f"(coalesce({clean}, {_double_literal(fit.medians[c])}) - {_double_literal(fit.means[c])})"
            f" / {_double_literal(fit.scales[c])}")


def preprocessing_stages(fit: FittedPreprocessing, output_col: str = FEATURES_COL) -> list:
    """Built-in stages that assemble ``output_col`` from rows whose categories are indexed."""
    exprs = [f"{_scaled(fit, c)} AS {_num_col(i)}" for i, c in enumerate(fit.numeric)]
    stages: list = [SQLTransformer(statement="SELECT *" + "".join(", " + e for e in exprs) + " FROM __THIS__")]
    assembled = [_num_col(i) for i in range(len(fit.numeric))]
    if fit.categorical:
        ohe = [f"__ohe_{i}" for i in range(len(fit.categorical))]
        # The encoder treats an unseen text's number as invalid, puts it in one extra last slot
        # and drops that: it encodes as all zeros.
        stages.append(OneHotEncoder(inputCols=[_code_col(i) for i in range(len(fit.categorical))], outputCols=ohe,
                                    dropLast=True, handleInvalid="keep"))
        assembled += ohe
    stages.append(VectorAssembler(inputCols=assembled, outputCol=output_col, handleInvalid="error"))
    return stages


def fit_pipeline(df: DataFrame, fit: FittedPreprocessing, estimator=None) -> PipelineModel:
    """Fit the preprocessing stages (and ``estimator``, if given) as one model for rows with indexed categories."""
    stages = preprocessing_stages(fit)
    if isinstance(estimator, Forest):  # reads scaled numbers and slot numbers, not the vector made of them
        stages = stages[:1]
        estimator.over([_num_col(i) for i in range(len(fit.numeric))],
                       {_code_col(i): fit.slots.sizes[c] for i, c in enumerate(fit.categorical)})
    if estimator is not None:
        stages.append(estimator)
    return Pipeline(stages=stages).fit(fit.slots.index(df))


def long_features(df: DataFrame, fit: FittedPreprocessing, id_col: str = "report_id") -> DataFrame:
    """(id, feature_index, feature, value) for every slot of the vector that is not 0.

    Computed straight from the rows, without materialising wide vectors: one
    row per numeric column with its scaled value, and one row per categorical
    column for the slot of its imputed value.  Unseen values give no row.
    """
    parts = [f"{i}, {_sql_literal(c)}, {_scaled(fit, c)}" for i, c in enumerate(fit.numeric)]
    start = len(fit.numeric)
    for i, c in enumerate(fit.categorical):
        size = fit.slots.sizes[c]
        parts.append(f"CASE WHEN {_code_col(i)} < {size} THEN {start} + int({_code_col(i)}) END, "
                     f"concat({_sql_literal(c + '=')}, {_cat_col(i)}), 1.0D")
        start += size
    rows = fit.slots.index(df).selectExpr(_quote(id_col), f"stack({len(parts)}, {', '.join(parts)}) AS (feature_index, feature, value)")
    return rows.where(F.col("feature_index").isNotNull())
