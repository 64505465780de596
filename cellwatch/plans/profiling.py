"""Profiling, cleaning, splitting and scaling of the training export.

Every statistic is one aggregate over the file (partial aggregation per task,
a small merge at the end); results are unpivoted after aggregating so the
data itself is never multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.operators import series as S
from cellwatch.operators.quantiles import exact_quantiles
from cellwatch.plans.features import BASE_FEATURES, MODEL_FEATURES, clean, training_labels_frame
from cellwatch.sources import tables

TARGETS = ["RUL", "Failure_Probability"]
REQUIRED = BASE_FEATURES + TARGETS
ALL_FEATURES = BASE_FEATURES + ["Component_Health_Score", "Ambient_Temperature"]
QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]

# Range rules in order, on canonical units: (rule name, file column, unit
# factor, lower bound, upper bound), bounds included.
RANGE_RULE_TABLE = [
    ("soh", "SoH", 100.0, 0.0, 100.0),
    ("Battery_Temperature", "Battery_Temperature", 1.0, -40.0, 85.0),
    ("Battery_Voltage", "Battery_Voltage", 1.0, 0.0, 1000.0),
    ("Battery_Current", "Battery_Current", 1.0, -1000.0, 1000.0),
    ("power", "Power_Consumption", 1000.0, 0.0, 100000.0),
    ("Charge_Cycles", "Charge_Cycles", 1.0, 0.0, 10000.0),
    ("Component_Health_Score", "Component_Health_Score", 1.0, 0.0, 100.0),
]


def range_rules():
    """(rule name, canonical-unit expression, lo, hi) for each range rule."""
    return [(name, F.col(col) * factor if factor != 1.0 else F.col(col), lo, hi)
            for name, col, factor, lo, hi in RANGE_RULE_TABLE]


def _missing(c: str) -> F.Column:
    col = F.col(c)
    return col.isNull() | F.isnan(col) if c != "Failure_Probability" else col.isNull()


def _present(c: str) -> F.Column:
    return ~_missing(c)


def _unpivot(df: DataFrame, rows: list[F.Column]) -> DataFrame:
    return df.select(F.inline(F.array(*rows)))


def dataset_check(spark: SparkSession, data_dir: str, required=None) -> DataFrame:
    """Whether each required feature and target exists, with row and column counts."""
    raw = tables.training_samples(spark, data_dir)
    required = list(required or REQUIRED)
    # The file's own columns, not those that the reader declares.
    cols = spark.read.parquet(f"{data_dir}/training_samples.parquet").columns
    counted = raw.agg(F.count(F.lit(1)).alias("rows"))
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(c in cols).alias("present"),
                     F.col("rows").cast("bigint").alias("rows"), F.lit(len(cols)).alias("columns"))
            for c in required]
    return _unpivot(counted, rows)


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (NULL or NaN) per feature and target, only columns with gaps."""
    raw = tables.training_samples(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.count_if(_missing(c)).alias(c) for c in REQUIRED]
    counted = raw.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("missing"),
                     (F.col(c) * 100.0 / F.col("_n")).alias("missing_pct")) for c in REQUIRED]
    return _unpivot(counted, rows).where(F.col("missing") > 0)


def _literal_array(values) -> F.Column:
    return F.array(*[F.lit(v).cast("double") for v in values])


def feature_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample deviation, min, quartiles (linear interpolation) and
    max per feature over non-missing values, rounded to 4 decimals.

    Quartiles are exact (:func:`exact_quantiles`: bounded brackets, never a
    whole column in one task).
    """
    df = clean(tables.training_samples(spark, data_dir))
    aggs = []
    for c in BASE_FEATURES:
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__mean"),
                 F.stddev_samp(c).alias(f"{c}__std"), F.min(c).alias(f"{c}__min"),
                 F.max(c).alias(f"{c}__max")]
    quartiles = exact_quantiles(df, {c: F.col(c) for c in BASE_FEATURES}, [0.25, 0.5, 0.75])
    stats = df.agg(*aggs).withColumns({f"{c}__q": _literal_array(quartiles[c]) for c in BASE_FEATURES})
    r = lambda e: F.round(e, 4)
    rows = [F.struct(F.lit(c).alias("feature"), F.col(f"{c}__n").cast("bigint").alias("count"),
                     r(F.col(f"{c}__mean")).alias("mean"), r(F.col(f"{c}__std")).alias("std"),
                     r(F.col(f"{c}__min")).alias("min"), r(F.col(f"{c}__q")[0]).alias("p25"),
                     r(F.col(f"{c}__q")[1]).alias("p50"), r(F.col(f"{c}__q")[2]).alias("p75"),
                     r(F.col(f"{c}__max")).alias("max"))
            for c in BASE_FEATURES]
    return _unpivot(stats, rows)


def feature_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 100000) -> DataFrame:
    """Approximate percentiles of every feature (rank error about 1/accuracy
    of the count), with exact counts; mergeable sketches, bounded memory."""
    df = clean(tables.training_samples(spark, data_dir))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    aggs = []
    for c in ALL_FEATURES:
        aggs += [F.count(c).alias(f"{c}__n"), F.percentile_approx(c, qs, accuracy).alias(f"{c}__q")]
    stats = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("feature"), F.lit(q).alias("q"),
                     F.col(f"{c}__q")[i].alias("value"), F.col(f"{c}__n").cast("bigint").alias("count"))
            for c in ALL_FEATURES for i, q in enumerate(QUANTILES)]
    return _unpivot(stats, rows).where(F.col("count") > 0)


def target_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, max, mean and sample deviation of the remaining-life label."""
    df = clean(tables.training_samples(spark, data_dir))
    return df.agg(F.count("RUL").alias("rows"), F.min("RUL").alias("min"), F.max("RUL").alias("max"),
                  F.avg("RUL").alias("mean"), F.stddev_samp("RUL").alias("std"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per failure class, their share, and the positive-class weight."""
    df = tables.training_samples(spark, data_dir).where(F.col("Failure_Probability").isNotNull())
    counts = df.groupBy(F.col("Failure_Probability").alias("failure_class")).agg(
        F.count(F.lit(1)).alias("samples"))
    totals = counts.agg(F.sum("samples").alias("t"),
                        F.sum(F.when(F.col("failure_class") == 0, F.col("samples"))).alias("n0"),
                        F.sum(F.when(F.col("failure_class") == 1, F.col("samples"))).alias("n1"))
    total = totals.select("t").scalar()
    weight = totals.select(F.try_divide(F.coalesce(F.col("n0"), F.lit(0)).cast("double"), F.col("n1"))).scalar()
    return counts.select("failure_class", "samples", (F.col("samples") / total).alias("share"),
                         weight.alias("pos_weight"))


def rule_checks(df: DataFrame) -> list[F.Column]:
    """Per rule: True when the line keeps the rule (missing breaks it)."""
    out = []
    for _, expr, lo, hi in range_rules():
        value = F.nanvl(expr, F.lit(None).cast("double"))
        out.append(F.coalesce(value.between(lo, hi), F.lit(False)))
    return out


def range_filter_frame(raw: DataFrame) -> DataFrame:
    keep = None
    for check in rule_checks(raw):
        keep = check if keep is None else keep & check
    return raw.where(keep)


def range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training lines breaking no physical range rule, columns unchanged."""
    return range_filter_frame(tables.training_samples(spark, data_dir))


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per range rule: observed extremes, and the lines whose first broken rule it is."""
    raw = tables.training_samples(spark, data_dir)
    checks = rule_checks(raw)
    first = None
    for (name, _, _, _), ok in zip(reversed(range_rules()), reversed(checks)):
        first = F.when(~ok, F.lit(name)).otherwise(first if first is not None else F.lit(None))
    df = raw.withColumn("_first", first)
    aggs = []
    for name, expr, _, _ in range_rules():
        v = F.nanvl(expr, F.lit(None).cast("double"))
        hit = F.col("_first") == name
        aggs += [F.min(v).alias(f"{name}__omin"), F.max(v).alias(f"{name}__omax"),
                 F.count_if(hit).alias(f"{name}__n"),
                 F.min(F.when(hit, v)).alias(f"{name}__vmin"), F.max(F.when(hit, v)).alias(f"{name}__vmax")]
    stats = df.agg(*aggs)
    rows = [F.struct(F.lit(n).alias("column_name"), F.col(f"{n}__omin").alias("observed_min"),
                     F.col(f"{n}__omax").alias("observed_max"),
                     F.col(f"{n}__n").cast("bigint").alias("violations"),
                     F.col(f"{n}__vmin").alias("violation_min"), F.col(f"{n}__vmax").alias("violation_max"))
            for n, _, _, _ in range_rules()]
    return _unpivot(stats, rows)


def iqr_filter_frame(raw: DataFrame, columns=None, exact: bool = True, accuracy: int = 100000) -> DataFrame:
    """Column-by-column interquartile filter, quartiles recomputed on the
    survivors at each step.

    Each step runs one aggregate over the base table with the filters found
    so far, and inlines the two bounds as literals, so the plan stays flat
    instead of nesting one subquery per column.
    """
    columns = list(columns or BASE_FEATURES)
    keep = F.lit(True)
    for c in columns:
        value = F.nanvl(F.col(c), F.lit(None).cast("double"))
        if exact:
            q = exact_quantiles(raw.where(keep), {"q": value}, [0.25, 0.75])["q"]
        else:
            qexpr = F.percentile_approx(value, F.array(F.lit(0.25), F.lit(0.75)), accuracy)
            q = raw.where(keep).agg(qexpr.alias("q")).first().q
        if q is None or q[0] is None:
            keep = keep & F.lit(False)
            continue
        q1, q3 = float(q[0]), float(q[1])
        iqr = q3 - q1
        keep = keep & F.coalesce(value.between(q1 - 1.5 * iqr, q3 + 1.5 * iqr), F.lit(False))
    return raw.where(keep)


def iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove outliers column by column with exact interquartile bounds."""
    return iqr_filter_frame(tables.training_samples(spark, data_dir))


def iqr_filter_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interquartile filter with approximate quartiles for large files."""
    return iqr_filter_frame(tables.training_samples(spark, data_dir), exact=False)


DROP_COLUMNS = MODEL_FEATURES + TARGETS


def drop_incomplete_frame(raw: DataFrame, columns=None) -> DataFrame:
    keep = None
    for c in columns or DROP_COLUMNS:
        keep = _present(c) if keep is None else keep & _present(c)
    return raw.where(keep)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with every model feature and target present (NaN counts as missing)."""
    return drop_incomplete_frame(tables.training_samples(spark, data_dir))


IMPUTE_COLUMNS = BASE_FEATURES + TARGETS


def mean_impute_frame(raw: DataFrame, columns=None) -> DataFrame:
    columns = list(columns or IMPUTE_COLUMNS)
    df = clean(raw)
    # One aggregate for all means, inlined as constants (one scalar subquery
    # per column would rescan the file once per column).
    means = df.agg(*[F.avg(c).alias(c) for c in columns]).first()
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(means[c]).cast("double")).alias(c) for c in columns]
    return df.select("sample_id", *filled)


def mean_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing features and targets replaced by the file-wide column mean."""
    return mean_impute_frame(tables.training_samples(spark, data_dir))


def dataset_head(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` lines of the training file (smallest sample_id)."""
    return tables.training_samples(spark, data_dir).orderBy("sample_id").limit(n)


def smallest_rul_values(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` smallest distinct non-missing remaining-life labels, ranked."""
    df = clean(tables.training_samples(spark, data_dir))
    top = df.where(F.col("RUL").isNotNull()).select(F.col("RUL").alias("rul")).distinct() \
        .orderBy("rul").limit(n)
    # ``top`` has at most n rows, so ranking it in one partition is bounded.
    from pyspark.sql.window import Window
    return top.select(F.row_number().over(Window.orderBy("rul")).alias("rank"), "rul")


def split_column(seed: int = 42, test: float = 0.2, validation: float = 0.0,
                 key: str = "sample_id") -> F.Column:
    """Seeded, unstratified split from a hash of (seed, key): independent of
    partitioning, file order and other lines, so reruns and subsets agree."""
    u = F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit((1 << 53) - 1)) / float(1 << 53)
    return (F.when(u < test, F.lit("test"))
            .when(u < test + (1 - test) * validation, F.lit("validation"))
            .otherwise(F.lit("train")))


def seeded_split(spark: SparkSession, data_dir: str, seed: int = 42, test: float = 0.2,
                 validation: float = 0.0) -> DataFrame:
    """train / validation / test assignment of every training line."""
    return tables.training_samples(spark, data_dir).select(
        "sample_id", split_column(seed, test, validation).alias("split"))


def standard_scaler_stats(df: DataFrame, features) -> DataFrame:
    aggs = []
    for c in features:
        v = F.nanvl(F.col(c), F.lit(None).cast("double"))
        aggs += [F.avg(v).alias(f"{c}__m"), F.stddev_pop(v).alias(f"{c}__s")]
    stats = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("feature"), F.col(f"{c}__m").alias("mean"),
                     F.col(f"{c}__s").alias("std"),
                     F.when(F.col(f"{c}__s") == 0, F.lit(1.0)).otherwise(F.col(f"{c}__s")).alias("divisor"))
            for c in features]
    return _unpivot(stats, rows)


def standard_scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of each base feature (divisor 1 when 0)."""
    return standard_scaler_stats(tables.training_samples(spark, data_dir), BASE_FEATURES)


def robust_scaler_stats(df: DataFrame, features) -> DataFrame:
    values = {c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in features}
    quartiles = exact_quantiles(df, values, [0.25, 0.5, 0.75])
    stats = df.sparkSession.range(1).select(*[_literal_array(quartiles[c]).alias(f"{c}__q") for c in features])
    rows = []
    for c in features:
        q = F.col(f"{c}__q")
        iqr = q[2] - q[0]
        rows.append(F.struct(F.lit(c).alias("feature"), q[1].alias("median"), iqr.alias("iqr"),
                             F.when(iqr == 0, F.lit(1.0)).otherwise(iqr).alias("divisor")))
    return _unpivot(stats, rows)


def robust_scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and interquartile range of each model feature (divisor 1 when 0)."""
    return robust_scaler_stats(tables.training_samples(spark, data_dir), MODEL_FEATURES)


def confusion_metrics(pairs: DataFrame, predicted: str, actual: str) -> DataFrame:
    """tp, fp, fn, tn and accuracy, precision, recall, F1 (0 on a zero denominator)."""
    c = pairs.agg(
        F.count_if((F.col(predicted) == 1) & (F.col(actual) == 1)).alias("tp"),
        F.count_if((F.col(predicted) == 1) & (F.col(actual) != 1)).alias("fp"),
        F.count_if((F.col(predicted) != 1) & (F.col(actual) == 1)).alias("fn"),
        F.count_if((F.col(predicted) != 1) & (F.col(actual) != 1)).alias("tn"))
    div = lambda a, b: F.coalesce(F.try_divide(a.cast("double"), b), F.lit(0.0))
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    precision, recall = div(tp, tp + fp), div(tp, tp + fn)
    return c.select(tp.cast("bigint").alias("tp"), fp.cast("bigint").alias("fp"),
                    fn.cast("bigint").alias("fn"), tn.cast("bigint").alias("tn"),
                    div(tp + tn, tp + fp + fn + tn).alias("accuracy"),
                    precision.alias("precision"), recall.alias("recall"),
                    div(2 * precision * recall, precision + recall).alias("f1"))


def _label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.training_samples(spark, data_dir)
    labels = training_labels_frame(clean(raw))
    return labels.join(raw.select("sample_id", "Failure_Probability"), "sample_id")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-derived failure class against the file's failure label."""
    pairs = _label_pairs(spark, data_dir).where(
        F.col("failure_class").isNotNull() & F.col("Failure_Probability").isNotNull())
    return confusion_metrics(pairs, "failure_class", "Failure_Probability")


def exact_auc(scored: DataFrame, score: str, label: str, buckets: int = 10000) -> DataFrame:
    """Exact ROC AUC with ties counted one half, without a global sort.

    Lines are aggregated per distinct score into (positives, negatives); a
    blocked running sum over scores (blocks of width 1/buckets) gives the negatives
    strictly below each score. AUC = sum(pos * (neg_below + neg / 2)) / (P N).
    """
    per_score = (scored.groupBy(F.col(score).alias("s"))
                 .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
                 .withColumn("_all", F.lit(0)))
    # Blocks only need to follow score order; a fixed grid keeps the plan
    # free of extra passes to find the score range.
    blocked = per_score.withColumn(S.BLOCK, F.floor(F.col("s") * buckets).cast("long"))
    ranked = S.series_scan(blocked, "_all", ["s"], sums={"neg_le": F.col("neg")})
    totals = ranked.agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * (F.col("neg_le") - F.col("neg") + F.col("neg") / 2.0)).alias("u"))
    return totals.select(
        F.col("positives").cast("bigint").alias("positives"),
        F.col("negatives").cast("bigint").alias("negatives"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("u") / (F.col("positives").cast("double") * F.col("negatives")))
        .cast("double").alias("auc"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the rule-derived failure risk as a score for the file's label."""
    pairs = _label_pairs(spark, data_dir).where(
        F.col("failure_risk").isNotNull() & F.col("Failure_Probability").isNotNull())
    out = exact_auc(pairs, "failure_risk", "Failure_Probability")
    return out.select(F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
                      F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"), "auc")
