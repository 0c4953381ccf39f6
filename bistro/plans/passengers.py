"""Passenger manifest: imputation, encoding, outcome checks and the survival analysis tables.

The manifest holds the training and test files together, told apart by ``Split``. Statistics are
per split where a job says so (own statistics) or from the training rows only (model input).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bistro.operators import aggregate as A
from bistro.operators.columns import sparse_column_decisions
from bistro.operators.distributions import compare_distributions, density_curve, grouped_histogram
from bistro.operators.impute import encode_values, fill_group_median, median_values, mode_values, modes
from bistro.operators.joins import complete_categories, with_group_stats
from bistro.operators.profile import describe_all, iqr_outliers, table_overview
from bistro.operators.quality import check_domain, check_unique
from bistro.operators.quantiles import quantile_table
from bistro.operators.ranking import ranked_top
from bistro.session import scratch_path, table_path
from bistro.sources.files import read_parquet

log = logging.getLogger(__name__)

# Integer codes of the model input.
SEX_CODES = {"male": 0, "female": 1}
PORT_CODES = {"S": 0, "C": 1, "Q": 2}
CLASS_DOMAIN = (1, 2, 3)
SPLITS = ("train", "test")
IMPUTED_ORDER = ("PassengerId", "Split", "Survived", "Pclass", "Name", "Sex", "Age", "SibSp", "Parch", "Ticket", "Fare",
                 "Embarked")


def load_voyagers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed passenger manifest of ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, "voyagers"))


def load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed outcome file of ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, "voyage_outcomes"))


def impute_passengers(manifest: DataFrame) -> DataFrame:
    """Each split filled with its own statistics: median age and fare (interpolated), commonest
    port (alphabetically smallest on ties); cabin dropped.

    The statistics, one row per split, are broadcast to the rows.
    """
    med = quantile_table(manifest, ["Age", "Fare"], [0.5], ["m"], ["Split"])
    med = med.groupBy("Split").agg(F.max(F.when(F.col("column_name") == "Age", F.col("m"))).alias("_age"),
                                   F.max(F.when(F.col("column_name") == "Fare", F.col("m"))).alias("_fare"))
    port = modes(manifest, ["Embarked"], ["Split"]).withColumnRenamed("Embarked", "_port")
    stats = med.join(port, on="Split", how="full")
    filled = with_group_stats(manifest, stats, ["Split"]).withColumns({
        "Age": F.coalesce("Age", "_age"), "Fare": F.coalesce("Fare", "_fare"), "Embarked": F.coalesce("Embarked", "_port"),
    })
    return filled.select(*IMPUTED_ORDER)


def nulls_left(df: DataFrame) -> dict[str, int]:
    """Null count per column, one aggregate."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]).first()
    return row.asDict()


def impute_passengers_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes each cleaned split to its own folder and reads them back; nulls left per column are
    attached as ``nulls_left``."""
    cleaned = impute_passengers(load_voyagers(spark, data_dir))
    target = out_dir or scratch_path(spark, "passengers-imputed")
    cleaned.write.mode("overwrite").partitionBy("Split").parquet(target)
    out = read_parquet(spark, target, cleaned.schema).select(*IMPUTED_ORDER)
    out.nulls_left = nulls_left(out)
    log.info("nulls left after imputation: %s", {c: n for c, n in out.nulls_left.items() if n})
    return out


def encode_passengers(manifest: DataFrame, stats: str = "train", default_port: str = "S") -> DataFrame:
    """Model input: cabin and ticket dropped, gaps imputed, sex and port as integer codes.

    ``stats='train'``: ages of both splits from the train median age, test fares from the train
    median fare, train ports from the train's commonest port (test ports stay null).
    ``stats='own'``: each split's own median age and fare, and ``default_port`` for every missing port.
    """
    if stats == "train":
        train = manifest.where(F.col("Split") == "train")
        med = median_values(train, ["Age", "Fare"])
        port = mode_values(train, ["Embarked"])["Embarked"]
        is_train, is_test = F.col("Split") == "train", F.col("Split") == "test"
        df = manifest.withColumns({
            "Age": F.coalesce(F.col("Age"), F.lit(med["Age"]).cast("double")),
            "Fare": F.when(is_test & F.col("Fare").isNull(), F.lit(med["Fare"]).cast("double")).otherwise(F.col("Fare")),
            "Embarked": F.when(is_train & F.col("Embarked").isNull(), F.lit(port)).otherwise(F.col("Embarked")),
        })
    elif stats == "own":
        med = quantile_table(manifest, ["Age", "Fare"], [0.5], ["m"], ["Split"])
        med = med.groupBy("Split").agg(F.max(F.when(F.col("column_name") == "Age", F.col("m"))).alias("_age"),
                                       F.max(F.when(F.col("column_name") == "Fare", F.col("m"))).alias("_fare"))
        df = with_group_stats(manifest, med, ["Split"]).withColumns({
            "Age": F.coalesce("Age", "_age"), "Fare": F.coalesce("Fare", "_fare"),
            "Embarked": F.coalesce(F.col("Embarked"), F.lit(default_port))}).drop("_age", "_fare")
    else:
        raise ValueError(f"stats must be 'train' or 'own', not {stats!r}")
    df = encode_values(df, "Sex", SEX_CODES)
    df = encode_values(df, "Embarked", PORT_CODES)
    return df.select("PassengerId", "Split", "Survived", "Pclass", "Name", F.col("Sex").cast("int"), "Age", "SibSp",
                     "Parch", "Fare", F.col("Embarked").cast("int"))


def encode_passengers_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the train and test outputs to separate folders and reads both back."""
    encoded = encode_passengers(load_voyagers(spark, data_dir))
    target = out_dir or scratch_path(spark, "passengers-encoded")
    encoded.write.mode("overwrite").partitionBy("Split").parquet(target)
    cols = encoded.columns
    return read_parquet(spark, target, encoded.schema).select(*cols)


def manifest_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape and per-column types and counts of the manifest."""
    return table_overview(load_voyagers(spark, data_dir))


def manifest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every manifest column."""
    return describe_all(load_voyagers(spark, data_dir))


def fare_outliers(manifest: DataFrame) -> DataFrame:
    """Passengers outside the 1.5 IQR fare fences, with the fences."""
    return iqr_outliers(manifest, "Fare").select("PassengerId", "Fare", "lower", "upper")


def sparse_columns(manifest: DataFrame) -> DataFrame:
    """Keep/drop decision per manifest column (at most half missing is kept)."""
    return sparse_column_decisions(manifest, 0.5)


def sparse_columns_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The keep/drop decision per column; the manifest with only kept columns is written aside."""
    manifest = load_voyagers(spark, data_dir)
    decisions = sparse_columns(manifest)
    kept = [r["column_name"] for r in decisions.where("kept").collect()]
    target = out_dir or scratch_path(spark, "passengers-kept-columns")
    manifest.select(*[c for c in manifest.columns if c in kept]).write.mode("overwrite").parquet(target)
    return decisions


def class_share_by_sex(manifest: DataFrame) -> DataFrame:
    """Count and share of each class within each sex."""
    shares = A.value_shares(manifest, "Pclass", ["Sex"])
    return shares.select("Sex", "Pclass", "count", "share")


def outcome_by_class_counts(manifest: DataFrame) -> DataFrame:
    """Training passengers per class and outcome."""
    return A.cross_counts(manifest.where(F.col("Split") == "train"), "Pclass", "Survived")


def survival_rate(manifest: DataFrame) -> DataFrame:
    """Training passengers with an outcome and their survival percentage."""
    rate = A.target_rate(manifest.where(F.col("Split") == "train"), "Survived")
    return rate.select("passengers", F.col("rate_pct").alias("survival_pct"))


def survival_rate_by_group(manifest: DataFrame, groups: tuple[str, ...] = ("Sex", "Pclass", "Embarked")) -> DataFrame:
    """Training survival rate per value of each grouping column, highest first within a column."""
    train = manifest.where((F.col("Split") == "train") & F.col("Survived").isNotNull())
    long = train.select(F.col("Survived").cast("double").alias("_s"),
                        F.explode(F.array(*[F.struct(F.lit(g).alias("group_column"), F.col(g).cast("string").alias("group_value"))
                                            for g in groups])).alias("_g"))
    long = long.select("_g.group_column", "_g.group_value", "_s").where(F.col("group_value").isNotNull())
    out = long.groupBy("group_column", "group_value").agg(F.count(F.lit(1)).alias("passengers"), F.avg("_s").alias("rate"))
    return out.orderBy("group_column", F.col("rate").desc(), "group_value")


def age_histogram_by_outcome(manifest: DataFrame, bins: int = 30) -> DataFrame:
    """Age histogram of training passengers per outcome on shared edges."""
    train = manifest.where((F.col("Split") == "train") & F.col("Age").isNotNull() & F.col("Survived").isNotNull())
    return grouped_histogram(train, "Age", ["Survived"], bins).select("Survived", "bin", "lower", "upper", "count")


def fare_density(manifest: DataFrame) -> DataFrame:
    """Gaussian kernel density of fares on 200 points, scaled to a 30-bin histogram."""
    return density_curve(manifest, "Fare", 200, 30)


def compare_train_test(manifest: DataFrame) -> DataFrame:
    """Train against test distributions of age, fare, sex, class and port."""
    return compare_distributions(manifest, "Split", ["Age", "Fare"], ["Sex", "Pclass", "Embarked"], 30)


def class_counts_fixed_domain(manifest: DataFrame) -> DataFrame:
    """Passengers per split over classes 1, 2 and 3, zero when absent."""
    counts = manifest.where(F.col("Pclass").isNotNull() & F.col("Split").isNotNull()) \
        .groupBy("Split", "Pclass").agg(F.count(F.lit(1)).alias("count"))
    return complete_categories(counts, "Pclass", CLASS_DOMAIN, by_domain=[(s,) for s in SPLITS], by=["Split"])


def fill_age_by_group(manifest: DataFrame) -> DataFrame:
    """Ages filled with the median of the same class and sex."""
    filled = fill_group_median(manifest, "Age", ["Pclass", "Sex"], out="age_filled", flag="imputed")
    return filled.select("PassengerId", "Pclass", "Sex", "Age", "age_filled", "imputed")


def top_fares(manifest: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest fares ranked, ties by passenger id."""
    paid = manifest.where(F.col("Fare").isNotNull())
    top = ranked_top(paid, [F.col("Fare").desc(), F.col("PassengerId").asc()], n)
    return top.select(F.col("rank").cast("int"), "PassengerId", "Name", "Pclass", "Fare")


def attach_outcomes(manifest: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Test passengers with the published outcome, null when the file lacks their id."""
    test = manifest.where(F.col("Split") == "test").drop("Survived", "Split")
    out = outcomes.select("PassengerId", F.col("Survived").alias("outcome"))
    return test.join(out, on="PassengerId", how="left")


def cabin_flag(manifest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rate per split and class, manifest with ``has_cabin`` in place of ``Cabin``)."""
    flagged = manifest.withColumn("has_cabin", F.col("Cabin").isNotNull().cast("int")).drop("Cabin")
    rate = flagged.groupBy("Split", "Pclass").agg(F.count(F.lit(1)).alias("passengers"),
                                                  F.sum("has_cabin").cast("long").alias("with_cabin"))
    rate = rate.withColumn("cabin_rate", F.col("with_cabin") / F.col("passengers"))
    return rate, flagged


def cabin_flag_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Has-cabin rate per split and class; the flagged manifest is written aside."""
    rate, flagged = cabin_flag(load_voyagers(spark, data_dir))
    flagged.write.mode("overwrite").parquet(out_dir or scratch_path(spark, "passengers-cabin-flag"))
    return rate


PASSENGER_MEASURES = ("Survived", "SibSp", "Parch", "FamilySize", "Age", "Fare")


def with_family_size(manifest: DataFrame) -> DataFrame:
    """Adds FamilySize = SibSp + Parch + 1."""
    return manifest.withColumn("FamilySize", (F.col("SibSp") + F.col("Parch") + 1).cast("int"))


def family_size_outcomes(manifest: DataFrame) -> DataFrame:
    """Training passengers per (family size, outcome), the data behind the family-size count plot."""
    train = with_family_size(manifest.where((F.col("Split") == "train") & F.col("Survived").isNotNull()))
    return A.cross_counts(train, "FamilySize", "Survived")


def passenger_correlations(manifest: DataFrame) -> DataFrame:
    """Pearson correlation of outcome, family and fare measures on the training passengers."""
    from bistro.operators.distributions import correlation_matrix
    train = with_family_size(manifest.where(F.col("Split") == "train"))
    return correlation_matrix(train, PASSENGER_MEASURES)


def outcome_survivors_by_class(manifest: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Survivors per class among test passengers matched to the published outcomes (inner join; the
    manifest's own empty outcome column is suffixed away)."""
    from bistro.operators.joins import inner_join
    test = manifest.where(F.col("Split") == "test")
    merged = inner_join(test, outcomes, ["PassengerId"], suffixes=("_manifest", ""))
    return merged.groupBy("Pclass").agg(F.sum("Survived").cast("long").alias("survivors"),
                                        F.count(F.lit(1)).alias("passengers")).orderBy("Pclass")


def validate_outcomes(outcomes: DataFrame) -> DataFrame:
    """Is PassengerId a unique key, and does the outcome hold only 0 and 1?"""
    uniq = check_unique(outcomes, ["PassengerId"]).first()
    dom = check_domain(outcomes, "Survived", [0, 1]).first()
    spark = outcomes.sparkSession
    return spark.createDataFrame(
        [(uniq["row_count"], uniq["duplicate_ids"], uniq["id_unique"], dom["domain_violations"], dom["domain_ok"])],
        "row_count bigint, duplicate_ids bigint, id_unique boolean, domain_violations bigint, domain_ok boolean")


def survivors_by_cabin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survivors per cabin text among the test passengers with a published outcome and a known cabin."""
    test = load_voyagers(spark, data_dir).where((F.col("Split") == "test") & F.col("Cabin").isNotNull())
    outcomes = load_outcomes(spark, data_dir).select("PassengerId", F.col("Survived").alias("_survived"))
    return test.select("PassengerId", "Cabin").join(outcomes, "PassengerId").groupBy("Cabin").agg(
        F.sum("_survived").cast("long").alias("survivors"))


# Reference SQL (DuckDB) -------------------------------------------------------------------------

_MODE_BY_SPLIT = """(SELECT Split, FIRST(Embarked ORDER BY n DESC, Embarked) AS p FROM (
  SELECT Split, Embarked, COUNT(*) AS n FROM voyagers WHERE Embarked IS NOT NULL GROUP BY 1, 2) GROUP BY Split)"""

IMPUTE_PASSENGERS_SQL = f"""
SELECT PassengerId, Split, Survived, Pclass, Name, Sex, COALESCE(Age, a) AS Age, SibSp, Parch, Ticket,
       COALESCE(Fare, f) AS Fare, COALESCE(Embarked, p) AS Embarked
FROM voyagers
LEFT JOIN (SELECT Split, quantile_cont(Age, 0.5) AS a, quantile_cont(Fare, 0.5) AS f FROM voyagers GROUP BY Split) st USING (Split)
LEFT JOIN {_MODE_BY_SPLIT} po USING (Split)"""

ENCODE_PASSENGERS_SQL = """
WITH tr AS (SELECT quantile_cont(Age, 0.5) AS a, quantile_cont(Fare, 0.5) AS f FROM voyagers WHERE Split = 'train'),
po AS (SELECT Embarked AS p FROM voyagers WHERE Split = 'train' AND Embarked IS NOT NULL GROUP BY 1 ORDER BY COUNT(*) DESC, 1 LIMIT 1)
SELECT PassengerId, Split, Survived, Pclass, Name,
       CAST(CASE Sex WHEN 'male' THEN 0 WHEN 'female' THEN 1 END AS INTEGER) AS Sex,
       COALESCE(Age, (SELECT a FROM tr)) AS Age, SibSp, Parch,
       CASE WHEN Split = 'test' AND Fare IS NULL THEN (SELECT f FROM tr) ELSE Fare END AS Fare,
       CAST(CASE (CASE WHEN Split = 'train' AND Embarked IS NULL THEN (SELECT p FROM po) ELSE Embarked END)
            WHEN 'S' THEN 0 WHEN 'C' THEN 1 WHEN 'Q' THEN 2 END AS INTEGER) AS Embarked
FROM voyagers"""

_MANIFEST = (("PassengerId", "bigint"), ("Split", "string"), ("Survived", "int"), ("Pclass", "int"), ("Name", "string"),
             ("Sex", "string"), ("Age", "double"), ("SibSp", "int"), ("Parch", "int"), ("Ticket", "string"),
             ("Fare", "double"), ("Cabin", "string"), ("Embarked", "string"))
_NUMERIC = [c for c, t in _MANIFEST if t in ("bigint", "int", "double")]
_TEXT = [c for c, t in _MANIFEST if t == "string"]

TABLE_OVERVIEW_SQL = "\nUNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, '{t}' AS data_type, COUNT({c}) AS non_null_count, "
    f"COUNT(*) AS row_count, CAST({len(_MANIFEST)} AS INTEGER) AS column_count FROM voyagers" for i, (c, t) in enumerate(_MANIFEST))

DESCRIBE_ALL_SQL = "\nUNION ALL ".join(
    [f"""SELECT '{c}' AS column_name, COUNT({c}) AS count, CAST(NULL AS BIGINT) AS "unique", CAST(NULL AS VARCHAR) AS top,
       CAST(NULL AS BIGINT) AS freq, AVG(CAST({c} AS DOUBLE)) AS mean, STDDEV_SAMP(CAST({c} AS DOUBLE)) AS std,
       CAST(MIN({c}) AS DOUBLE) AS min, quantile_cont(CAST({c} AS DOUBLE), 0.25) AS q25,
       quantile_cont(CAST({c} AS DOUBLE), 0.5) AS q50, quantile_cont(CAST({c} AS DOUBLE), 0.75) AS q75,
       CAST(MAX({c}) AS DOUBLE) AS max FROM voyagers""" for c in _NUMERIC]
    + [f"""SELECT '{c}', CAST(COALESCE(SUM(n), 0) AS BIGINT), COUNT(v), FIRST(v ORDER BY n DESC, v), FIRST(n ORDER BY n DESC, v),
       NULL, NULL, NULL, NULL, NULL, NULL, NULL
       FROM (SELECT {c} AS v, COUNT(*) AS n FROM voyagers WHERE {c} IS NOT NULL GROUP BY 1)""" for c in _TEXT])

FARE_OUTLIERS_SQL = """
WITH q AS (SELECT quantile_cont(Fare, 0.25) AS q1, quantile_cont(Fare, 0.75) AS q3 FROM voyagers)
SELECT PassengerId, Fare, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM voyagers, q WHERE Fare < q1 - 1.5 * (q3 - q1) OR Fare > q3 + 1.5 * (q3 - q1)"""

SPARSE_COLUMNS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT({c}) AS non_null_count, COUNT({c}) >= COUNT(*) * 0.5 AS kept FROM voyagers"
    for c, _ in _MANIFEST)

CLASS_SHARE_BY_SEX_SQL = """
SELECT Sex, Pclass, n AS count, n / SUM(n) OVER (PARTITION BY Sex) AS share FROM (
  SELECT Sex, Pclass, COUNT(*) AS n FROM voyagers WHERE Sex IS NOT NULL AND Pclass IS NOT NULL GROUP BY 1, 2)"""

OUTCOME_BY_CLASS_COUNTS_SQL = """
SELECT Pclass, Survived, COUNT(*) AS count FROM voyagers
WHERE Split = 'train' AND Pclass IS NOT NULL AND Survived IS NOT NULL GROUP BY 1, 2"""

SURVIVAL_RATE_SQL = """
SELECT COUNT(*) AS passengers, 100 * AVG(CAST(Survived AS DOUBLE)) AS survival_pct
FROM voyagers WHERE Split = 'train' AND Survived IS NOT NULL"""

SURVIVAL_RATE_BY_GROUP_SQL = "\nUNION ALL ".join(
    f"""SELECT '{g}' AS group_column, CAST({g} AS VARCHAR) AS group_value, COUNT(*) AS passengers,
       AVG(CAST(Survived AS DOUBLE)) AS rate FROM voyagers
       WHERE Split = 'train' AND Survived IS NOT NULL AND {g} IS NOT NULL GROUP BY 2""" for g in ("Sex", "Pclass", "Embarked"))


def _hist(values: str, groups: str) -> str:
    from bistro.plans.sales import histogram_sql
    return "WITH " + histogram_sql(values, 30, groups)


AGE_HISTOGRAM_BY_OUTCOME_SQL = _hist(
    "SELECT Survived, Age AS x FROM voyagers WHERE Split = 'train' AND Age IS NOT NULL AND Survived IS NOT NULL",
    "Survived")

FARE_DENSITY_SQL = """
WITH v AS (SELECT Fare AS x FROM voyagers WHERE Fare IS NOT NULL AND NOT isnan(Fare)),
s AS (SELECT COUNT(*) AS n, stddev_samp(x) AS sd, MIN(x) AS lo, MAX(x) AS hi FROM v),
h AS (SELECT *, sd * pow(n, -0.2) AS bw FROM s),
g AS (SELECT CAST(k AS INTEGER) AS k, lo + k * (hi - lo) / 199 AS x FROM h CROSS JOIN range(0, 200) r(k)),
d AS (SELECT g.k, g.x, SUM(exp(-pow((g.x - v.x) / bw, 2) / 2)) / (n * bw * sqrt(2 * pi())) AS density
      FROM g CROSS JOIN v CROSS JOIN h GROUP BY g.k, g.x, n, bw)
SELECT k, x, density, density * (SELECT n * (hi - lo) / 30 FROM s) AS scaled FROM d"""


def _compare_sql() -> str:
    from bistro.plans.sales import histogram_sql
    parts = []
    for c in ("Age", "Fare"):
        parts.append(f"""SELECT '{c}' AS column_name, Split, CAST(bin AS VARCHAR) AS bucket, count FROM (
  WITH {histogram_sql(f"SELECT Split, {c} AS x FROM voyagers WHERE {c} IS NOT NULL", 30, "Split")})""")
    for c in ("Sex", "Pclass", "Embarked"):
        parts.append(f"""SELECT '{c}', Split, CAST({c} AS VARCHAR), COUNT(*) FROM voyagers WHERE {c} IS NOT NULL GROUP BY 2, 3""")
    union = "\nUNION ALL ".join(parts)
    return f"""SELECT column_name, Split, bucket, count, count / SUM(count) OVER (PARTITION BY column_name, Split) AS share
FROM ({union})"""


COMPARE_TRAIN_TEST_SQL = _compare_sql()

CLASS_COUNTS_FIXED_DOMAIN_SQL = """
SELECT s.Split, c.Pclass, COALESCE(n, 0) AS count
FROM (VALUES ('train'), ('test')) s(Split) CROSS JOIN (VALUES (1), (2), (3)) c(Pclass)
LEFT JOIN (SELECT Split, Pclass, COUNT(*) AS n FROM voyagers GROUP BY 1, 2) v ON v.Split = s.Split AND v.Pclass = c.Pclass"""

FILL_AGE_BY_GROUP_SQL = """
SELECT PassengerId, v.Pclass, v.Sex, Age, COALESCE(Age, m) AS age_filled, Age IS NULL AND m IS NOT NULL AS imputed
FROM voyagers v LEFT JOIN (SELECT Pclass, Sex, quantile_cont(Age, 0.5) AS m FROM voyagers
                           WHERE Pclass IS NOT NULL AND Sex IS NOT NULL GROUP BY 1, 2) g
  ON g.Pclass = v.Pclass AND g.Sex = v.Sex"""

TOP_FARES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY Fare DESC, PassengerId) AS INTEGER) AS rank, PassengerId, Name, Pclass, Fare
FROM voyagers WHERE Fare IS NOT NULL ORDER BY Fare DESC, PassengerId LIMIT 10"""

ATTACH_OUTCOMES_SQL = """
SELECT v.PassengerId, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked, o.Survived AS outcome
FROM voyagers v LEFT JOIN voyage_outcomes o ON o.PassengerId = v.PassengerId WHERE Split = 'test'"""

CABIN_FLAG_SQL = """
SELECT Split, Pclass, COUNT(*) AS passengers, CAST(SUM(CASE WHEN Cabin IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS with_cabin,
       SUM(CASE WHEN Cabin IS NOT NULL THEN 1 ELSE 0 END) / COUNT(*) AS cabin_rate
FROM voyagers GROUP BY 1, 2"""

VALIDATE_OUTCOMES_SQL = """
SELECT n AS row_count, n - d AS duplicate_ids, n - d = 0 AND nulls = 0 AS id_unique, bad AS domain_violations, bad = 0 AS domain_ok
FROM (SELECT COUNT(*) AS n, COUNT(DISTINCT PassengerId) + MAX(CASE WHEN PassengerId IS NULL THEN 1 ELSE 0 END) AS d,
             COUNT(*) FILTER (WHERE PassengerId IS NULL) AS nulls,
             COUNT(*) FILTER (WHERE Survived IS NULL OR Survived NOT IN (0, 1)) AS bad FROM voyage_outcomes)"""

FAMILY_SIZE_OUTCOMES_SQL = """
SELECT CAST(SibSp + Parch + 1 AS INTEGER) AS FamilySize, Survived, COUNT(*) AS count FROM voyagers
WHERE Split = 'train' AND Survived IS NOT NULL GROUP BY 1, 2"""


def _passenger_corr_sql() -> str:
    parts = []
    src = "(SELECT *, CAST(SibSp + Parch + 1 AS INTEGER) AS FamilySize FROM voyagers WHERE Split = 'train')"
    for a in PASSENGER_MEASURES:
        for b in PASSENGER_MEASURES:
            ok = f"regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0"
            r = "1.0" if a == b else (f"greatest(-1.0, least(1.0, regr_sxy({b}, {a}) / "
                                      f"sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a}))))")
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN {ok} THEN {r} END AS r FROM {src}")
    return "\nUNION ALL ".join(parts)


PASSENGER_CORRELATIONS_SQL = _passenger_corr_sql()

OUTCOME_SURVIVORS_BY_CLASS_SQL = """
SELECT Pclass, CAST(SUM(o.Survived) AS BIGINT) AS survivors, COUNT(*) AS passengers
FROM voyagers v JOIN voyage_outcomes o ON o.PassengerId = v.PassengerId WHERE Split = 'test' GROUP BY 1 ORDER BY 1"""

SURVIVORS_BY_CABIN_SQL = """
SELECT Cabin, CAST(SUM(o.Survived) AS BIGINT) AS survivors FROM voyagers v JOIN voyage_outcomes o USING (PassengerId)
WHERE v.Split = 'test' AND Cabin IS NOT NULL GROUP BY 1"""
