"""Streaming-service catalogue: cleaning, chart filtering, the problem audit and catalogue profiles.

Titles come scraped: padded or mis-cased categories, titles that differ only by accents or case,
unreadable dates, durations in two units, impossible release years and comma lists with empty
items. Cleaning keeps every row; the audit lists the problems of the raw table.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bistro.functions.dates import CATALOGUE_DATE_FORMAT, parse_date
from bistro.functions.text import duration_parts, fold_key, is_null_like, leading_integer, split_list, strip, strip_lower
from bistro.operators.distributions import histogram, whole_number_histograms
from bistro.operators.impute import nullify_sentinel
from bistro.operators.profile import cardinality, rare_values, top_values
from bistro.operators.quality import casing_report, commonest_values, logical_duplicates, top_duplicate_keys
from bistro.operators.quantiles import quantile_table
from bistro.operators.ranking import sample_rows, top_per_group
from bistro.operators.transforms import with_fold_key
from bistro.session import cut_lineage, scratch_path, table_path
from bistro.sources.files import read_csv, read_parquet, write_csv

log = logging.getLogger(__name__)

STRIPPED_COLUMNS = ("type", "title", "director", "cast", "country", "rating", "duration", "listed_in", "description",
                    "date_added")
# Canonical spelling of the content type, keyed by the stripped lower-case value.
TYPE_CANONICAL = {"movie": "Movie", "tv show": "TV Show"}
YEAR_RANGE = (1900, 2025)
TOP_VALUE_COLUMNS = ("type", "rating", "country", "director", "release_year", "duration")
CLEAN_ORDER = ("show_id", "type", "title", "director", "cast", "country", "date_added", "date_added_dt", "release_year",
               "rating", "duration", "duration_minutes", "seasons", "listed_in", "description")


def load_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed catalogue table of ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, "titles"))


def added_date(c: str | Column) -> Column:
    """'September 25, 2021' (day with or without padding) read from the stripped text, else null."""
    return parse_date(c, [CATALOGUE_DATE_FORMAT], strip_first=True)


def canonical_type(c: str | Column) -> Column:
    """Stripped type, with 'movie' and 'tv show' (any case) spelled canonically."""
    m = F.create_map(*[x for k, v in TYPE_CANONICAL.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, strip_lower(c)), strip(c))


def clean_titles(raw: DataFrame) -> DataFrame:
    """Every input row: text stripped, canonical type, parsed date added, minutes or seasons from the
    duration, release years outside 1900..2025 nulled."""
    df = raw.withColumns({c: strip(c) for c in STRIPPED_COLUMNS if c in raw.columns})
    minutes, seasons = duration_parts("duration")
    df = df.withColumns({
        "type": canonical_type("type"),
        "date_added_dt": added_date("date_added"),
        "duration_minutes": minutes,
        "seasons": seasons,
        "release_year": F.when(F.col("release_year").between(*YEAR_RANGE), F.col("release_year")),
    })
    return df.select(*CLEAN_ORDER)


def clean_titles_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the cleaned catalogue as UTF-8 CSV with a header and reads it back typed."""
    cleaned = clean_titles(load_titles(spark, data_dir))
    target = out_dir or scratch_path(spark, "titles-clean")
    write_csv(cleaned, target)
    return read_csv(spark, target, schema=cleaned.schema, multiline=True)


def filter_titles(raw: DataFrame, stages: dict[str, Observation] | None = None) -> DataFrame:
    """Chart input: rows with type, country and release year, type lower-cased, country and title
    stripped, date added parsed with its year and month, no release year after 2025.

    Row counts after each filter are observed into ``stages`` when given."""
    def mark(df, name):
        if stages is None:
            return df
        stages[name] = Observation(name)
        return df.observe(stages[name], F.count(F.lit(1)).alias("rows"))
    df = mark(raw, "input")
    df = mark(df.na.drop(subset=["type", "country", "release_year"]), "complete")
    d = added_date("date_added")
    df = df.withColumns({"type": strip_lower("type"), "country": strip("country"), "title": strip("title"), "date_added": d})
    df = mark(df.where(F.col("release_year") <= YEAR_RANGE[1]), "not_future")
    return df.withColumns({"year_added": F.year("date_added"), "month_added": F.month("date_added")})


def filter_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chart input, checkpointed, with ``filter_report``: per filter the rows it removed and their
    share of the input (also logged)."""
    stages: dict[str, Observation] = {}
    out = cut_lineage(filter_titles(load_titles(spark, data_dir), stages))
    counts = [(name, obs.get["rows"]) for name, obs in stages.items()]
    total = counts[0][1] if counts else 0
    report = [(name, prev - rows, (prev - rows) / total if total else None)
              for (_, prev), (name, rows) in zip(counts, counts[1:])]
    for name, removed, share in report:
        log.info("filter %s removed %d rows (%.4f of the input)", name, removed, share or 0.0)
    out.filter_report = report
    return out


AUDIT_ISSUES = ("duplicate_title", "bad_date", "bad_year", "bad_duration", "missing_director")


def audit_titles(raw: DataFrame) -> DataFrame:
    """(show_id, issue, title, detail) for every issue each raw row has; detail is the offending value."""
    dup_ids = logical_duplicates(title_keys(raw), "title_key").select("show_id").distinct().withColumn("_dup", F.lit(True))
    flagged = raw.join(dup_ids, on="show_id", how="left")
    minutes, seasons = duration_parts("duration")
    issues = F.array(
        F.when(F.col("_dup").isNotNull(), F.struct(F.lit("duplicate_title").alias("issue"), F.col("title").alias("detail"))),
        F.when(F.col("date_added").isNotNull() & added_date("date_added").isNull(),
               F.struct(F.lit("bad_date").alias("issue"), F.col("date_added").alias("detail"))),
        F.when(~F.col("release_year").between(*YEAR_RANGE),
               F.struct(F.lit("bad_year").alias("issue"), F.col("release_year").cast("string").alias("detail"))),
        F.when(minutes.isNull() & seasons.isNull(),
               F.struct(F.lit("bad_duration").alias("issue"), F.col("duration").alias("detail"))),
        F.when(is_null_like("director"),
               F.struct(F.lit("missing_director").alias("issue"), F.col("director").alias("detail"))),
    )
    exploded = flagged.select("show_id", "title", F.explode(F.filter(issues, lambda s: s.isNotNull())).alias("_i"))
    return exploded.select("show_id", F.col("_i.issue").alias("issue"), "title", F.col("_i.detail").alias("detail"))


def audit_titles_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the audit with one output folder per issue and reads it back."""
    audit = audit_titles(load_titles(spark, data_dir))
    target = out_dir or scratch_path(spark, "titles-audit")
    audit.write.mode("overwrite").partitionBy("issue").parquet(target)
    return read_parquet(spark, target, audit.schema).select("show_id", "issue", "title", "detail")


def title_keys(raw: DataFrame) -> DataFrame:
    """(show_id, title, title_key), checkpointed: the key is computed once (in Python only for titles
    with non-ASCII characters), and the key counts and the rows sharing a key both read it."""
    return cut_lineage(with_fold_key(raw.select("show_id", "title"), "title", "title_key"))


def logical_duplicate_titles(raw: DataFrame) -> DataFrame:
    """Every title whose folded key is shared by another row."""
    return logical_duplicates(title_keys(raw), "title_key").select("show_id", "title", "title_key")


def top_duplicate_titles(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most repeated folded title keys."""
    return top_duplicate_keys(title_keys(raw), "title_key", k)


def unparseable_dates(raw: DataFrame) -> DataFrame:
    """Titles whose date added is present but does not read."""
    return raw.where(F.col("date_added").isNotNull() & added_date("date_added").isNull()).select("show_id", "date_added")


def bad_date_values(raw: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` commonest unreadable date-added texts with their counts."""
    return commonest_values(unparseable_dates(raw), "date_added", k)


def duration_issues(raw: DataFrame) -> DataFrame:
    """Titles whose duration gives neither minutes nor seasons (null included)."""
    minutes, seasons = duration_parts("duration")
    return raw.where(minutes.isNull() & seasons.isNull()).select("show_id", "duration")


def type_rating_casing(raw: DataFrame) -> DataFrame:
    """Top raw against top normalised values of type and rating."""
    return casing_report(raw, ["type", "rating"], 10)


def rating_counts(raw: DataFrame) -> DataFrame:
    """Rows per rating as given, commonest first."""
    counts = raw.where(F.col("rating").isNotNull()).groupBy("rating").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.col("count").desc(), F.col("rating").asc())


def genres_exploded(raw: DataFrame) -> DataFrame:
    """One row per (title, position, genre) of the stripped non-empty list items; a title without
    items keeps one row with null position and genre."""
    items = split_list("listed_in")
    ex = raw.select("show_id", F.posexplode_outer(items).alias("_pos", "genre"))
    return ex.select("show_id", (F.col("_pos") + 1).cast("int").alias("position"), "genre")


def title_countries_exploded(raw: DataFrame) -> DataFrame:
    """One row per (title, position, country) of the stripped non-empty production countries; a
    title without any keeps one row with null position and country."""
    ex = raw.select("show_id", F.posexplode_outer(split_list("country")).alias("_pos", "country"))
    return ex.select("show_id", (F.col("_pos") + 1).cast("int").alias("position"), "country")


def _top_items(raw: DataFrame, col: str, name: str, k: int) -> DataFrame:
    items = raw.select(F.explode(split_list(col)).alias(name))
    counts = items.groupBy(name).agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.col("count").desc(), F.col(name).asc()).limit(k)


def top_genres(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` commonest genres over all list items."""
    return _top_items(raw, "listed_in", "genre", k)


def top_title_countries(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries most often named in production-country lists."""
    return _top_items(raw, "country", "country", k)


def top_folded_countries_genres(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` commonest production countries and genres, spellings that differ only in case, accents or
    surrounding spaces counted together.

    Each spelling is counted before it is folded, so the folding function sees every spelling once,
    not every title.
    """
    lists = read_parquet(spark, table_path(data_dir, "titles")).select("country", F.col("listed_in").alias("genre"))
    items = lists.unpivot([], ["country", "genre"], "field", "items").select("field", F.explode(F.split("items", ",")).alias("item"))
    spellings = items.groupBy("field", "item").agg(F.count(F.lit(1)).alias("_n"))
    counts = spellings.select("field", fold_key("item").alias("value"), "_n").where("value != ''") \
        .groupBy("field", "value").agg(F.sum("_n").alias("count"))
    return top_per_group(counts, ["field"], [F.col("count").desc(), F.col("value").asc()], k).drop("rank")


def titles_added_per_year(raw: DataFrame) -> DataFrame:
    """Titles per year added and canonical type."""
    cleaned = clean_titles(raw).where(F.col("date_added_dt").isNotNull())
    return cleaned.groupBy(F.year("date_added_dt").alias("year_added"), "type").agg(F.count(F.lit(1)).alias("count"))


def type_counts(raw: DataFrame) -> DataFrame:
    """Titles per canonical type of the cleaned catalogue (null types left out), commonest first."""
    counts = clean_titles(raw).where(F.col("type").isNotNull()).groupBy("type").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.col("count").desc(), F.col("type").asc())


def release_year_histogram(raw: DataFrame, since: int = 1980, bins: int = 30) -> DataFrame:
    """Equal-width histogram of the cleaned release years from ``since`` on (impossible years are
    already null), the data behind the release-year chart."""
    years = clean_titles(raw).where(F.col("release_year") >= since).select("release_year")
    return histogram(years, "release_year", bins)


def titles_added_by_year(raw: DataFrame) -> DataFrame:
    """Titles added per year of the parsed date added, in year order."""
    cleaned = clean_titles(raw).where(F.col("date_added_dt").isNotNull())
    return cleaned.groupBy(F.year("date_added_dt").alias("year_added")).agg(F.count(F.lit(1)).alias("count")).orderBy("year_added")


def season_counts(raw: DataFrame) -> DataFrame:
    """TV shows per number of seasons (from the duration text), in season order."""
    shows = clean_titles(raw).where((F.col("type") == "TV Show") & F.col("seasons").isNotNull())
    return shows.groupBy("seasons").agg(F.count(F.lit(1)).alias("count")).orderBy("seasons")


def movie_duration_stats(raw: DataFrame) -> DataFrame:
    """Running time of films (minutes only) per stripped rating, with the interpolated median."""
    films = clean_titles(raw).where((F.col("type") == "Movie") & F.col("duration_minutes").isNotNull())
    stats = films.groupBy("rating").agg(
        F.count(F.lit(1)).alias("films"), F.avg("duration_minutes").alias("mean_minutes"),
        F.min("duration_minutes").alias("min_minutes"), F.max("duration_minutes").alias("max_minutes"))
    med = quantile_table(films, ["duration_minutes"], [0.5], ["median_minutes"], ["rating"]).drop("column_name")
    joined = stats.join(med, on=stats["rating"].eqNullSafe(med["rating"]), how="left")
    return joined.select(stats["rating"], "films", "mean_minutes", "min_minutes", "max_minutes", "median_minutes")


def catalogue_cardinality(raw: DataFrame) -> DataFrame:
    """Exact distinct non-null values of every catalogue column."""
    return cardinality(raw)


def catalogue_top_values(raw: DataFrame) -> DataFrame:
    """The ten commonest raw values of the categorical catalogue columns."""
    return top_values(raw, list(TOP_VALUE_COLUMNS), 10)


def catalogue_rare_values(raw: DataFrame) -> DataFrame:
    """The three rarest values of the first five text columns."""
    text = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"][:5]
    return rare_values(raw, text, 3)


def sample_titles(raw: DataFrame, n: int = 100, seed: int = 42) -> DataFrame:
    """A repeatable sample of ``n`` titles for manual review."""
    return sample_rows(raw, n, "show_id", seed)


def catalogue_number_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release years and leading numbers of durations, whatever their unit, as the raw catalogue has them:
    30 bins each. Year 0 means missing."""
    measures = nullify_sentinel(load_titles(spark, data_dir), "release_year", 0).select(
        F.col("release_year").cast("long").alias("release_year"), leading_integer("duration").alias("duration"))
    return whole_number_histograms(measures.unpivot([], ["release_year", "duration"], "measure", "value"))


# Reference SQL (DuckDB) -------------------------------------------------------------------------

def _s(expr: str) -> str:
    from bistro.functions.text import sql_strip
    return sql_strip(expr)


_MONTH_NAMES = "january|february|march|april|may|june|july|august|september|october|november|december"


def _added_sql(expr: str) -> str:
    t = _s(expr)
    return (f"CASE WHEN regexp_full_match(lower({t}), '({_MONTH_NAMES}) [0-9]{{1,2}}, [0-9]{{4}}') "
            f"THEN CAST(try_strptime({t}, '%B %d, %Y') AS DATE) END")


def _token_sql(expr: str) -> str:
    from bistro.functions.text import WHITESPACE_CLASS
    tok = f"string_split_regex({_s(expr)}, '{WHITESPACE_CLASS}+')[1]"
    return f"CASE WHEN regexp_full_match({tok}, '[+-]?[0-9]+') THEN TRY_CAST({tok} AS INTEGER) END"


def _minutes_sql(expr: str) -> str:
    return f"CASE WHEN lower({_s(expr)}) LIKE '%min%' THEN {_token_sql(expr)} END"


def _seasons_sql(expr: str) -> str:
    low = f"lower({_s(expr)})"
    return f"CASE WHEN {low} NOT LIKE '%min%' AND {low} LIKE '%season%' THEN {_token_sql(expr)} END"


CLEAN_TITLES_SQL = f"""
SELECT show_id, CASE lower({_s('type')}) WHEN 'movie' THEN 'Movie' WHEN 'tv show' THEN 'TV Show' ELSE {_s('type')} END AS type,
       {_s('title')} AS title, {_s('director')} AS director, {_s('"cast"')} AS "cast", {_s('country')} AS country,
       {_s('date_added')} AS date_added, {_added_sql('date_added')} AS date_added_dt,
       CASE WHEN release_year BETWEEN 1900 AND 2025 THEN release_year END AS release_year, {_s('rating')} AS rating,
       {_s('duration')} AS duration, {_minutes_sql('duration')} AS duration_minutes, {_seasons_sql('duration')} AS seasons,
       {_s('listed_in')} AS listed_in, {_s('description')} AS description
FROM titles"""

FILTER_TITLES_SQL = f"""
SELECT show_id, lower({_s('type')}) AS type, {_s('title')} AS title, director, "cast", {_s('country')} AS country,
       {_added_sql('date_added')} AS date_added, release_year, rating, duration, listed_in, description,
       CAST(year({_added_sql('date_added')}) AS INTEGER) AS year_added, CAST(month({_added_sql('date_added')}) AS INTEGER) AS month_added
FROM titles WHERE type IS NOT NULL AND country IS NOT NULL AND release_year IS NOT NULL AND release_year <= 2025"""

_TITLE_COLUMNS = ("show_id", "type", "title", "director", "cast", "country", "date_added", "release_year", "rating",
                  "duration", "listed_in", "description")

COLUMN_CARDINALITY_SQL = "\nUNION ALL ".join(
    f"""SELECT '{c}' AS column_name, COUNT(DISTINCT "{c}") AS distinct_count FROM titles""" for c in _TITLE_COLUMNS)


def _ranked_values_sql(cols, k: int, ascending: bool, normalize: bool = False, form: str | None = None) -> str:
    def val(c):
        v = f'CAST("{c}" AS VARCHAR)'
        return f"lower({_s(v)})" if normalize else v
    counts = "\nUNION ALL ".join(
        f"SELECT '{c}' AS column_name, {val(c)} AS value, COUNT(*) AS count FROM titles WHERE \"{c}\" IS NOT NULL GROUP BY 2"
        for c in cols)
    order = "count ASC" if ascending else "count DESC"
    tag = f"'{form}' AS form, " if form else ""
    return f"""SELECT column_name, {tag}CAST(rank AS INTEGER) AS rank, value, count FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY {order}, value) AS rank FROM ({counts})) WHERE rank <= {k}"""


TOP_VALUES_SQL = _ranked_values_sql(TOP_VALUE_COLUMNS, 10, ascending=False)
RARE_VALUES_SQL = _ranked_values_sql(("show_id", "type", "title", "director", "cast"), 3, ascending=True)
CASING_REPORT_SQL = (_ranked_values_sql(("type", "rating"), 10, False, form="raw") + "\nUNION ALL\n"
                     + _ranked_values_sql(("type", "rating"), 10, False, normalize=True, form="normalized"))

UNPARSEABLE_DATES_SQL = f"SELECT show_id, date_added FROM titles WHERE date_added IS NOT NULL AND {_added_sql('date_added')} IS NULL"

BAD_DATE_VALUES_SQL = f"""
SELECT date_added, COUNT(*) AS count FROM ({UNPARSEABLE_DATES_SQL}) GROUP BY 1 ORDER BY count DESC, date_added LIMIT 20"""

DURATION_ISSUES_SQL = f"""
SELECT show_id, duration FROM titles WHERE ({_minutes_sql('duration')}) IS NULL AND ({_seasons_sql('duration')}) IS NULL"""

RATING_COUNTS_SQL = "SELECT rating, COUNT(*) AS count FROM titles WHERE rating IS NOT NULL GROUP BY 1 ORDER BY count DESC, rating"


def _items_sql(col: str) -> str:
    return f"list_filter(list_transform(string_split({col}, ','), lambda x: {_s('x')}), lambda x: x <> '')"


GENRES_EXPLODED_SQL = f"""
WITH t AS (SELECT show_id, {_items_sql('listed_in')} AS items FROM titles)
SELECT show_id, CAST(i AS INTEGER) AS position, items[i] AS genre
FROM (SELECT show_id, items, unnest(generate_series(1, len(items))) AS i FROM t WHERE len(items) > 0)
UNION ALL SELECT show_id, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR) FROM t WHERE items IS NULL OR len(items) = 0"""


TITLE_COUNTRIES_EXPLODED_SQL = f"""
WITH t AS (SELECT show_id, {_items_sql('country')} AS items FROM titles)
SELECT show_id, CAST(i AS INTEGER) AS position, items[i] AS country
FROM (SELECT show_id, items, unnest(generate_series(1, len(items))) AS i FROM t WHERE len(items) > 0)
UNION ALL SELECT show_id, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR) FROM t WHERE items IS NULL OR len(items) = 0"""


def _top_items_sql(col: str, name: str) -> str:
    return f"""SELECT {name}, COUNT(*) AS count FROM (SELECT unnest({_items_sql(col)}) AS {name} FROM titles)
GROUP BY 1 ORDER BY count DESC, {name} LIMIT 10"""


TOP_GENRES_SQL = _top_items_sql("listed_in", "genre")
TOP_TITLE_COUNTRIES_SQL = _top_items_sql("country", "country")

TITLES_ADDED_PER_YEAR_SQL = f"""
SELECT CAST(year(date_added_dt) AS INTEGER) AS year_added, type, COUNT(*) AS count FROM ({CLEAN_TITLES_SQL})
WHERE date_added_dt IS NOT NULL GROUP BY 1, 2"""

MOVIE_DURATION_STATS_SQL = f"""
SELECT rating, COUNT(*) AS films, AVG(duration_minutes) AS mean_minutes, MIN(duration_minutes) AS min_minutes,
       MAX(duration_minutes) AS max_minutes, quantile_cont(CAST(duration_minutes AS DOUBLE), 0.5) AS median_minutes
FROM ({CLEAN_TITLES_SQL}) WHERE type = 'Movie' AND duration_minutes IS NOT NULL GROUP BY rating"""

TYPE_COUNTS_SQL = f"""
SELECT type, COUNT(*) AS count FROM ({CLEAN_TITLES_SQL}) WHERE type IS NOT NULL GROUP BY 1 ORDER BY count DESC, type"""


def _release_hist_sql() -> str:
    from bistro.plans.sales import histogram_sql
    return "WITH " + histogram_sql(f"SELECT CAST(release_year AS DOUBLE) AS x FROM ({CLEAN_TITLES_SQL}) WHERE release_year >= 1980", 30)


RELEASE_YEAR_HISTOGRAM_SQL = _release_hist_sql()

TITLES_ADDED_BY_YEAR_SQL = f"""
SELECT CAST(year(date_added_dt) AS INTEGER) AS year_added, COUNT(*) AS count FROM ({CLEAN_TITLES_SQL})
WHERE date_added_dt IS NOT NULL GROUP BY 1 ORDER BY 1"""

SEASON_COUNTS_SQL = f"""
SELECT seasons, COUNT(*) AS count FROM ({CLEAN_TITLES_SQL}) WHERE type = 'TV Show' AND seasons IS NOT NULL
GROUP BY 1 ORDER BY 1"""

CATALOGUE_NUMBER_HISTOGRAMS_SQL = r"""
WITH numbers AS (
  SELECT 'release_year' AS measure, CAST(release_year AS BIGINT) AS v FROM titles WHERE release_year <> 0
  UNION ALL
  SELECT 'duration', CAST(regexp_extract(duration, '^\s*([0-9]+)(\s|$)', 1) AS BIGINT) FROM titles
  WHERE regexp_matches(duration, '^\s*[0-9]+(\s|$)')),
ends AS (SELECT measure, MIN(v) AS lo, MAX(v) AS hi FROM numbers GROUP BY 1),
bins AS (SELECT measure, lo, hi, CAST(unnest(range(1, 31)) AS INTEGER) AS bin FROM ends)
SELECT b.measure, b.bin, (30 * lo + (b.bin - 1) * (hi - lo)) / 30.0 AS lower, (30 * lo + b.bin * (hi - lo)) / 30.0 AS upper,
       (SELECT COUNT(*) FROM numbers n WHERE n.measure = b.measure AND LEAST((n.v - lo) * 30 // (hi - lo) + 1, 30) = b.bin) AS count
FROM bins b"""
