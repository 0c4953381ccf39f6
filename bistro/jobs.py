"""The job catalogue: one function per report or pipeline, each taking a session and the folder that
holds the landed tables (``<data_dir>/<table>.parquet``) and returning the result DataFrame.

Jobs that publish files write them under the session's shared folder (``spark.checkpoint.dir``)
and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bistro.plans import activity, catalogue, customers, landed, market, passengers, sales, store
from bistro.plans.catalogue import top_folded_countries_genres
from bistro.plans.customers import customer_segment_moves
from bistro.plans.mart import customer_cohorts, load_sales_warehouse, problem_order_factors, product_affinity, sales_cube
from bistro.plans.passengers import survivors_by_cabin
from bistro.plans.run import run_sales_analysis as _run_sales_analysis
from bistro.plans.survival import predict_survival
from bistro.session import scratch_path
from bistro.streaming import curation

# Sales e-commerce pipeline ---------------------------------------------------------------------


def curate_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw e-commerce export -> curated sales table partitioned by anio/mes."""
    return store.curate_store_sales_job(spark, data_dir)


def curate_store_sales_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local curation variant: parsed timestamp, integer year/month, one Parquet output."""
    return store.curate_store_sales_flat_job(spark, data_dir)


def register_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated sales published as analytics_db.sales_curated, read through the catalog."""
    return store.register_sales_table_job(spark, data_dir)


def margin_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, profit and margin % per category of the curated sales."""
    return store.margin_kpi_job(spark, data_dir)


def margin_kpi_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The margin KPI per curated year, month and category."""
    return store.margin_kpi_monthly_job(spark, data_dir)


def margin_kpi_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate, publish and query the KPI through the catalog in one session."""
    return store.margin_kpi_pipeline(spark, data_dir)


def prepare_store_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated e-commerce lines with parsed order dates, written as CSV."""
    return store.prepare_store_csv_job(spark, data_dir)


def top_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten sub-categories with the largest sales."""
    return store.top_subcategories(store.load_store_orders(spark, data_dir))


def _store_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.distinct_lines(store.load_store_orders(spark, data_dir))


def store_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and profit per category of the de-duplicated e-commerce lines, largest sales first."""
    return store.category_summary(_store_lines(spark, data_dir), "category", "total_sales")


def store_segment_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and profit per customer segment, most profitable first."""
    return store.category_summary(_store_lines(spark, data_dir), "segment", "total_profit")


def store_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales and profit of the de-duplicated e-commerce lines."""
    return store.store_monthly_trend(_store_lines(spark, data_dir))


def top_subcategories_by_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most profitable sub-categories of the de-duplicated e-commerce lines."""
    return store.top_by_profit(_store_lines(spark, data_dir), "sub_category", 10)


def store_measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of sales, quantity, discount and profit."""
    return store.store_measure_correlations(_store_lines(spark, data_dir))


def stream_margin_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly margin KPI kept current by a stream over the landed e-commerce files."""
    kpi_path = scratch_path(spark, "stream-margin")
    query = curation.stream_margin_monthly(spark, curation.landed_files(data_dir, "store_orders"), kpi_path,
                                           scratch_path(spark, "stream-margin-checkpoint"))
    query.awaitTermination()
    return curation.read_margin_monthly(spark, kpi_path)


# Marketplace pipeline --------------------------------------------------------------------------


def curate_market_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw marketplace lines -> curated orders partitioned by anio/mes, undated rows dropped."""
    return market.curate_market_orders_job(spark, data_dir)


def register_orders_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated marketplace folder declared as a partitioned catalog table."""
    return market.register_orders_table_job(spark, data_dir)


def register_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed marketplace export registered as orders_raw with its own schema."""
    return market.register_raw_orders(spark, data_dir)


def recurate_late_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental curation in arrival batches rewriting only touched partitions."""
    return market.recurate_late_partitions_job(spark, data_dir)


def stream_curate_market_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketplace curation as a checkpointed stream over the landed files."""
    target = scratch_path(spark, "stream-orders")
    query = curation.stream_curate_market_orders(spark, curation.landed_files(data_dir, "market_orders"), target,
                                                 scratch_path(spark, "stream-orders-checkpoint"))
    query.awaitTermination()
    return curation.read_stream_target(spark, target)


def parse_market_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount text beside its numeric reading."""
    return market.parse_market_amounts(market.load_market_orders(spark, data_dir))


def numeric_like_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketplace text columns that mostly hold numbers."""
    return market.market_numeric_like(spark, data_dir)


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows per landed order table."""
    return landed.duplicate_row_count(spark, data_dir)


def date_parse_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable share of each date-like column of the order exports."""
    return landed.date_parse_rates_all(spark, data_dir)


# Sales lines -----------------------------------------------------------------------------------


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales lines cleaned, written once and read back."""
    return sales.clean_order_lines_job(spark, data_dir)


def order_lines_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw sales lines each cleaning stage removes, tagged with the stage, for review."""
    return sales.dropped_lines_job(spark, data_dir)


def cleaning_stage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each cleaning stage of the sales lines and rows each stage dropped."""
    return sales.cleaning_stage_report(spark, data_dir)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the raw sales lines' numeric columns."""
    return sales.describe_raw_lines(spark, data_dir)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts per column of the raw sales lines."""
    return sales.null_profile_raw_lines(spark, data_dir)


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines breaking each positivity rule."""
    return sales.positivity_violations(spark, data_dir)


def value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed ranges of the raw sales lines."""
    return sales.raw_value_ranges(spark, data_dir)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct counts of every raw sales column."""
    return sales.approx_distinct_counts(spark, data_dir)


def cleaning_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the raw sales survives cleaning."""
    return sales.cleaning_retention(spark, data_dir)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.cleaned_lines(spark, data_dir)


def productline_summary(spark, data_dir):
    """Sales total, mean and lines per product line."""
    return sales.productline_summary(_lines(spark, data_dir))


def territory_share(spark, data_dir):
    """Each territory's share of total sales."""
    return sales.territory_share(_lines(spark, data_dir))


def average_order_value(spark, data_dir):
    """Mean of order totals."""
    return sales.average_order_value(_lines(spark, data_dir))


def territory_productline_matrix(spark, data_dir):
    """Territory x product line sales, empty cells 0, long form."""
    return sales.territory_productline_matrix(_lines(spark, data_dir))


def monthly_sales_trend(spark, data_dir):
    """Sales and lines per calendar month."""
    return sales.monthly_sales_trend(_lines(spark, data_dir))


def quarterly_totals(spark, data_dir):
    """Sales per year and quarter."""
    return sales.quarterly_totals(_lines(spark, data_dir))


def month_seasonality(spark, data_dir):
    """Sales per month of the year, years pooled."""
    return sales.month_seasonality(_lines(spark, data_dir))


def weekday_seasonality(spark, data_dir):
    """Sales per weekday."""
    return sales.weekday_seasonality(_lines(spark, data_dir))


def correlation_matrix(spark, data_dir):
    """Pearson correlations of the sales measures."""
    return sales.measure_correlations(_lines(spark, data_dir))


def sales_histogram(spark, data_dir):
    """30-bin histogram of line amounts."""
    return sales.sales_histogram(_lines(spark, data_dir))


def sales_box_stats(spark, data_dir):
    """Box-plot numbers of line amounts per product line."""
    return sales.sales_box_stats(_lines(spark, data_dir))


def outlier_rates(spark, data_dir):
    """IQR outlier counts of the key measures."""
    return sales.outlier_rates(_lines(spark, data_dir))


def product_performance(spark, data_dir):
    """Per-product sales figures, best sellers first."""
    return sales.product_performance(_lines(spark, data_dir))


def geo_performance(spark, data_dir):
    """Sales, orders and customers per country and territory."""
    return sales.geo_performance(_lines(spark, data_dir))


def territory_summary(spark, data_dir):
    """Sales, customers and product lines per territory."""
    return sales.territory_summary(_lines(spark, data_dir))


def deal_size_summary(spark, data_dir):
    """Sales figures per deal size."""
    return sales.deal_size_summary(_lines(spark, data_dir))


def status_summary(spark, data_dir):
    """Sales figures per order status."""
    return sales.status_summary(_lines(spark, data_dir))


def sales_summary(spark, data_dir):
    """Headline figures as key/value rows."""
    return sales.sales_summary(_lines(spark, data_dir))


def key_insights(spark, data_dir):
    """One-row digest of the leading product line, month, territory and more."""
    return sales.key_insights(_lines(spark, data_dir))


def top_customers(spark, data_dir):
    """The twenty largest customers."""
    return sales.top_customers(_lines(spark, data_dir))


def customer_concentration(spark, data_dir):
    """Share of sales from the twenty largest customers."""
    return sales.customer_concentration(_lines(spark, data_dir))


def approx_sales_quantiles(spark, data_dir):
    """Sketch percentiles of line amounts."""
    return sales.approx_sales_quantiles(_lines(spark, data_dir))


def categorical_top_values(spark, data_dir):
    """Ten commonest values and distinct counts of the categorical sales columns."""
    return sales.categorical_top_values(_lines(spark, data_dir))


def top_countries_by_sales(spark, data_dir):
    """The fifteen countries with the largest sales."""
    return sales.top_countries_by_sales(_lines(spark, data_dir))


def annual_sales(spark, data_dir):
    """Sales per export year."""
    return sales.annual_sales(_lines(spark, data_dir))


def run_sales_analysis(spark, data_dir):
    """Cleaning, exploration and insight stages in sequence."""
    return _run_sales_analysis(spark, data_dir)


# Customers -------------------------------------------------------------------------------------


def rfm_metrics(spark, data_dir):
    """Recency, frequency and monetary value per customer."""
    return customers.customer_metrics(spark, data_dir)


def rfm_scores(spark, data_dir):
    """Quartile RFM scores and code per customer."""
    return customers.rfm_scores(customers.customer_metrics(spark, data_dir))


def approx_rfm_scores(spark, data_dir):
    """RFM scores on sketch quartile edges."""
    return customers.approx_rfm_scores(customers.customer_metrics(spark, data_dir))


def rfm_segments(spark, data_dir):
    """Named RFM segment per customer."""
    scores = customers.rfm_scores(customers.customer_metrics(spark, data_dir))
    return customers.rfm_segments(scores).select("CUSTOMERNAME", "r_score", "f_score", "m_score", "rfm_code", "segment")


def segment_summary(spark, data_dir):
    """Customers, share and value per RFM segment."""
    return customers.segment_summary(customers.rfm_segments(customers.rfm_scores(customers.customer_metrics(spark, data_dir))))


def standardize_rfm(spark, data_dir):
    """Clustering features: RFM z-scores."""
    return customers.standardize_rfm(customers.customer_metrics(spark, data_dir))


def kmeans_segments(spark, data_dir):
    """Four k-means customer clusters on standardised RFM."""
    return customers.kmeans_customer_segments(customers.customer_metrics(spark, data_dir))


def cluster_profile(spark, data_dir):
    """Size and mean RFM per k-means cluster."""
    metrics = customers.customer_metrics(spark, data_dir)
    return customers.cluster_profile(customers.kmeans_customer_segments(metrics), metrics)


def rfm_from_raw(spark, data_dir):
    """Daily segmentation run from the raw lines, published per customer."""
    return customers.rfm_from_raw(spark, data_dir)


# Catalogue -------------------------------------------------------------------------------------


def _titles(spark, data_dir):
    return catalogue.load_titles(spark, data_dir)


def clean_titles(spark, data_dir):
    """Cleaned catalogue written as CSV."""
    return catalogue.clean_titles_job(spark, data_dir)


def filter_titles(spark, data_dir):
    """Catalogue rows fit for charts, with the rows each filter removed reported."""
    return catalogue.filter_titles_job(spark, data_dir)


def audit_titles(spark, data_dir):
    """Catalogue problems per title, one output per issue."""
    return catalogue.audit_titles_job(spark, data_dir)


def column_cardinality(spark, data_dir):
    """Exact distinct values per catalogue column."""
    return catalogue.catalogue_cardinality(_titles(spark, data_dir))


def top_values(spark, data_dir):
    """Ten commonest raw values of the categorical columns."""
    return catalogue.catalogue_top_values(_titles(spark, data_dir))


def rare_values(spark, data_dir):
    """Three rarest values of the first five text columns."""
    return catalogue.catalogue_rare_values(_titles(spark, data_dir))


def logical_duplicate_titles(spark, data_dir):
    """Titles matching another after folding case, accents and spaces."""
    return catalogue.logical_duplicate_titles(_titles(spark, data_dir))


def top_duplicate_titles(spark, data_dir):
    """Most repeated folded title keys."""
    return catalogue.top_duplicate_titles(_titles(spark, data_dir))


def unparseable_dates(spark, data_dir):
    """Titles whose date added is present but unreadable."""
    return catalogue.unparseable_dates(_titles(spark, data_dir))


def bad_date_values(spark, data_dir):
    """Commonest unreadable date-added texts."""
    return catalogue.bad_date_values(_titles(spark, data_dir))


def duration_issues(spark, data_dir):
    """Titles whose duration gives neither minutes nor seasons."""
    return catalogue.duration_issues(_titles(spark, data_dir))


def casing_report(spark, data_dir):
    """Raw against normalised top values of type and rating."""
    return catalogue.type_rating_casing(_titles(spark, data_dir))


def rating_counts(spark, data_dir):
    """Frequency of each rating as given."""
    return catalogue.rating_counts(_titles(spark, data_dir))


def genres_exploded(spark, data_dir):
    """One row per title and genre."""
    return catalogue.genres_exploded(_titles(spark, data_dir))


def title_countries_exploded(spark, data_dir):
    """One row per title and production country."""
    return catalogue.title_countries_exploded(_titles(spark, data_dir))


def top_genres(spark, data_dir):
    """Commonest genres."""
    return catalogue.top_genres(_titles(spark, data_dir))


def top_title_countries(spark, data_dir):
    """Commonest production countries."""
    return catalogue.top_title_countries(_titles(spark, data_dir))


def titles_added_per_year(spark, data_dir):
    """Titles added per year and type."""
    return catalogue.titles_added_per_year(_titles(spark, data_dir))


def type_counts(spark, data_dir):
    """Titles per canonical type."""
    return catalogue.type_counts(_titles(spark, data_dir))


def release_year_histogram(spark, data_dir):
    """Histogram of release years from 1980 on."""
    return catalogue.release_year_histogram(_titles(spark, data_dir))


def titles_added_by_year(spark, data_dir):
    """Titles added per year."""
    return catalogue.titles_added_by_year(_titles(spark, data_dir))


def season_counts(spark, data_dir):
    """TV shows per number of seasons."""
    return catalogue.season_counts(_titles(spark, data_dir))


def movie_duration_stats(spark, data_dir):
    """Film running times per rating."""
    return catalogue.movie_duration_stats(_titles(spark, data_dir))


def sample_titles(spark, data_dir):
    """Repeatable sample of 100 titles."""
    return catalogue.sample_titles(_titles(spark, data_dir))


# Passengers ------------------------------------------------------------------------------------


def _manifest(spark, data_dir):
    return passengers.load_voyagers(spark, data_dir)


def impute_passengers(spark, data_dir):
    """Each split imputed with its own statistics."""
    return passengers.impute_passengers_job(spark, data_dir)


def encode_passengers(spark, data_dir):
    """Model-ready passengers imputed from training statistics."""
    return passengers.encode_passengers_job(spark, data_dir)


def table_overview(spark, data_dir):
    """Shape and per-column types and counts of the manifest."""
    return passengers.manifest_overview(spark, data_dir)


def describe_all(spark, data_dir):
    """Profile of every manifest column."""
    return passengers.manifest_profile(spark, data_dir)


def fare_outliers(spark, data_dir):
    """Passengers outside the fare IQR fences."""
    return passengers.fare_outliers(_manifest(spark, data_dir))


def sparse_columns(spark, data_dir):
    """Keep/drop decision per manifest column."""
    return passengers.sparse_columns_job(spark, data_dir)


def class_share_by_sex(spark, data_dir):
    """Class shares within each sex."""
    return passengers.class_share_by_sex(_manifest(spark, data_dir))


def outcome_by_class_counts(spark, data_dir):
    """Outcome by class counts of training passengers."""
    return passengers.outcome_by_class_counts(_manifest(spark, data_dir))


def survival_rate(spark, data_dir):
    """Overall training survival percentage."""
    return passengers.survival_rate(_manifest(spark, data_dir))


def survival_rate_by_group(spark, data_dir):
    """Training survival rate per sex, class and port."""
    return passengers.survival_rate_by_group(_manifest(spark, data_dir))


def age_histogram_by_outcome(spark, data_dir):
    """Age histogram per outcome on shared bins."""
    return passengers.age_histogram_by_outcome(_manifest(spark, data_dir))


def fare_density(spark, data_dir):
    """Kernel density curve of fares."""
    return passengers.fare_density(_manifest(spark, data_dir))


def compare_train_test(spark, data_dir):
    """Train against test distributions per column."""
    return passengers.compare_train_test(_manifest(spark, data_dir))


def class_counts_fixed_domain(spark, data_dir):
    """Passenger counts per split over classes 1, 2, 3."""
    return passengers.class_counts_fixed_domain(_manifest(spark, data_dir))


def fill_age_by_group(spark, data_dir):
    """Ages filled with the class-and-sex median."""
    return passengers.fill_age_by_group(_manifest(spark, data_dir))


def top_fares(spark, data_dir):
    """Ten highest fares."""
    return passengers.top_fares(_manifest(spark, data_dir))


def attach_outcomes(spark, data_dir):
    """Test passengers with their published outcome."""
    return passengers.attach_outcomes(_manifest(spark, data_dir), passengers.load_outcomes(spark, data_dir))


def cabin_flag(spark, data_dir):
    """Has-cabin rate per split and class."""
    return passengers.cabin_flag_job(spark, data_dir)


def family_size_outcomes(spark, data_dir):
    """Training passengers per family size and outcome."""
    return passengers.family_size_outcomes(_manifest(spark, data_dir))


def passenger_correlations(spark, data_dir):
    """Correlations of outcome, family and fare measures on training passengers."""
    return passengers.passenger_correlations(_manifest(spark, data_dir))


def outcome_survivors_by_class(spark, data_dir):
    """Survivors per class among test passengers with a published outcome."""
    return passengers.outcome_survivors_by_class(_manifest(spark, data_dir), passengers.load_outcomes(spark, data_dir))


def validate_outcomes(spark, data_dir):
    """Key and domain check of the outcome file."""
    return passengers.validate_outcomes(passengers.load_outcomes(spark, data_dir))


# Repository activity ---------------------------------------------------------------------------


def branch_activity(spark, data_dir):
    """Head and first commit and commit count per branch."""
    return activity.branch_activity_job(spark, data_dir)


def branch_audit(spark, data_dir):
    """Branch activity plus pull requests into main, written as CSV."""
    return activity.branch_audit_job(spark, data_dir)


def pull_request_counts(spark, data_dir):
    """Pull requests per target branch by outcome."""
    return activity.pull_request_counts(activity.load_activity(spark, data_dir)[2])


# Reference SQL (DuckDB) of the jobs whose result SQL can state, by job name.
REFERENCE_SQL = {
    "clean_order_lines": sales.CLEAN_ORDER_LINES_SQL,
    "cleaning_stage_report": sales.CLEANING_STAGE_REPORT_SQL,
    "order_lines_dropped_rows": sales.ORDER_LINES_DROPPED_ROWS_SQL,
    "margin_kpi_pipeline": store.MARGIN_KPI_SQL,
    "productline_summary": sales.PRODUCTLINE_SUMMARY_SQL,
    "territory_share": sales.TERRITORY_SHARE_SQL,
    "average_order_value": sales.AVERAGE_ORDER_VALUE_SQL,
    "territory_productline_matrix": sales.TERRITORY_PRODUCTLINE_MATRIX_SQL,
    "monthly_sales_trend": sales.MONTHLY_SALES_TREND_SQL,
    "quarterly_totals": sales.QUARTERLY_TOTALS_SQL,
    "month_seasonality": sales.MONTH_SEASONALITY_SQL,
    "weekday_seasonality": sales.WEEKDAY_SEASONALITY_SQL,
    "correlation_matrix": sales.CORRELATION_MATRIX_SQL,
    "sales_histogram": sales.SALES_HISTOGRAM_SQL,
    "sales_box_stats": sales.SALES_BOX_STATS_SQL,
    "outlier_rates": sales.OUTLIER_RATES_SQL,
    "product_performance": sales.PRODUCT_PERFORMANCE_SQL,
    "geo_performance": sales.GEO_PERFORMANCE_SQL,
    "territory_summary": sales.TERRITORY_SUMMARY_SQL,
    "deal_size_summary": sales.DEAL_SIZE_SUMMARY_SQL,
    "status_summary": sales.STATUS_SUMMARY_SQL,
    "top_customers": sales.TOP_CUSTOMERS_SQL,
    "customer_concentration": sales.CUSTOMER_CONCENTRATION_SQL,
    "sales_summary": sales.SALES_SUMMARY_SQL,
    "key_insights": sales.KEY_INSIGHTS_SQL,
    "categorical_top_values": sales.CATEGORICAL_TOP_VALUES_SQL,
    "top_countries_by_sales": sales.TOP_COUNTRIES_BY_SALES_SQL,
    "annual_sales": sales.ANNUAL_SALES_SQL,
    "describe_numeric": sales.DESCRIBE_NUMERIC_SQL,
    "null_profile": sales.NULL_PROFILE_SQL,
    "rule_violations": sales.RULE_VIOLATIONS_SQL,
    "value_ranges": sales.VALUE_RANGES_SQL,
    "cleaning_retention": sales.CLEANING_RETENTION_SQL,
    "rfm_metrics": customers.RFM_METRICS_SQL,
    "rfm_scores": customers.RFM_SCORES_SQL,
    "rfm_segments": customers.RFM_SEGMENTS_SQL,
    "rfm_from_raw": customers.RFM_FROM_RAW_SQL,
    "segment_summary": customers.SEGMENT_SUMMARY_SQL,
    "standardize_rfm": customers.STANDARDIZE_RFM_SQL,
    "curate_store_sales": store.CURATE_STORE_SALES_SQL,
    "curate_store_sales_flat": store.CURATE_STORE_SALES_FLAT_SQL,
    "register_sales_table": store.REGISTER_SALES_TABLE_SQL,
    "margin_kpi": store.MARGIN_KPI_SQL,
    "margin_kpi_monthly": store.MARGIN_KPI_MONTHLY_SQL,
    "stream_margin_monthly": store.MARGIN_KPI_MONTHLY_SQL,
    "prepare_store_csv": store.PREPARE_STORE_CSV_SQL,
    "top_subcategories": store.TOP_SUBCATEGORIES_SQL,
    "store_category_summary": store.STORE_CATEGORY_SUMMARY_SQL,
    "store_segment_profit": store.STORE_SEGMENT_PROFIT_SQL,
    "store_monthly_trend": store.STORE_MONTHLY_TREND_SQL,
    "top_subcategories_by_profit": store.TOP_SUBCATEGORIES_BY_PROFIT_SQL,
    "store_measure_correlations": store.STORE_MEASURE_CORRELATIONS_SQL,
    "title_countries_exploded": catalogue.TITLE_COUNTRIES_EXPLODED_SQL,
    "curate_market_orders": market.CURATE_MARKET_ORDERS_SQL,
    "recurate_late_partitions": market.CURATE_MARKET_ORDERS_SQL,
    "stream_curate_market_orders": market.CURATE_MARKET_ORDERS_SQL,
    "register_orders_table": market.REGISTER_ORDERS_TABLE_SQL,
    "register_raw_orders": market.REGISTER_RAW_ORDERS_SQL,
    "parse_market_amounts": market.PARSE_MARKET_AMOUNTS_SQL,
    "numeric_like_columns": market.NUMERIC_LIKE_COLUMNS_SQL,
    "duplicate_row_count": landed.DUPLICATE_ROW_COUNT_SQL,
    "date_parse_rates": landed.DATE_PARSE_RATES_SQL,
    "clean_titles": catalogue.CLEAN_TITLES_SQL,
    "filter_titles": catalogue.FILTER_TITLES_SQL,
    "column_cardinality": catalogue.COLUMN_CARDINALITY_SQL,
    "top_values": catalogue.TOP_VALUES_SQL,
    "rare_values": catalogue.RARE_VALUES_SQL,
    "casing_report": catalogue.CASING_REPORT_SQL,
    "unparseable_dates": catalogue.UNPARSEABLE_DATES_SQL,
    "bad_date_values": catalogue.BAD_DATE_VALUES_SQL,
    "duration_issues": catalogue.DURATION_ISSUES_SQL,
    "rating_counts": catalogue.RATING_COUNTS_SQL,
    "genres_exploded": catalogue.GENRES_EXPLODED_SQL,
    "top_genres": catalogue.TOP_GENRES_SQL,
    "top_title_countries": catalogue.TOP_TITLE_COUNTRIES_SQL,
    "titles_added_per_year": catalogue.TITLES_ADDED_PER_YEAR_SQL,
    "movie_duration_stats": catalogue.MOVIE_DURATION_STATS_SQL,
    "type_counts": catalogue.TYPE_COUNTS_SQL,
    "release_year_histogram": catalogue.RELEASE_YEAR_HISTOGRAM_SQL,
    "titles_added_by_year": catalogue.TITLES_ADDED_BY_YEAR_SQL,
    "season_counts": catalogue.SEASON_COUNTS_SQL,
    "impute_passengers": passengers.IMPUTE_PASSENGERS_SQL,
    "encode_passengers": passengers.ENCODE_PASSENGERS_SQL,
    "table_overview": passengers.TABLE_OVERVIEW_SQL,
    "describe_all": passengers.DESCRIBE_ALL_SQL,
    "fare_outliers": passengers.FARE_OUTLIERS_SQL,
    "sparse_columns": passengers.SPARSE_COLUMNS_SQL,
    "class_share_by_sex": passengers.CLASS_SHARE_BY_SEX_SQL,
    "outcome_by_class_counts": passengers.OUTCOME_BY_CLASS_COUNTS_SQL,
    "survival_rate": passengers.SURVIVAL_RATE_SQL,
    "survival_rate_by_group": passengers.SURVIVAL_RATE_BY_GROUP_SQL,
    "age_histogram_by_outcome": passengers.AGE_HISTOGRAM_BY_OUTCOME_SQL,
    "fare_density": passengers.FARE_DENSITY_SQL,
    "compare_train_test": passengers.COMPARE_TRAIN_TEST_SQL,
    "class_counts_fixed_domain": passengers.CLASS_COUNTS_FIXED_DOMAIN_SQL,
    "fill_age_by_group": passengers.FILL_AGE_BY_GROUP_SQL,
    "top_fares": passengers.TOP_FARES_SQL,
    "attach_outcomes": passengers.ATTACH_OUTCOMES_SQL,
    "cabin_flag": passengers.CABIN_FLAG_SQL,
    "validate_outcomes": passengers.VALIDATE_OUTCOMES_SQL,
    "family_size_outcomes": passengers.FAMILY_SIZE_OUTCOMES_SQL,
    "passenger_correlations": passengers.PASSENGER_CORRELATIONS_SQL,
    "outcome_survivors_by_class": passengers.OUTCOME_SURVIVORS_BY_CLASS_SQL,
    "branch_activity": activity.BRANCH_ACTIVITY_SQL,
    "branch_audit": activity.BRANCH_AUDIT_SQL,
    "pull_request_counts": activity.PULL_REQUEST_COUNTS_SQL,
}
