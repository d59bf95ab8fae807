"""Entry points: every job as a function of ``(spark, tables_dir)``.

``tables_dir`` holds the input tables as ``<name>.parquet``, or as raw
``.csv``, ``.jsonl`` or ``.txt`` files. Each function
reads what it needs under the declared schemas and returns the result
DataFrame without running it (except where a job is iterative or writes its
own state, as noted). The session time zone is pinned to UTC because the raw
times are UTC wall-clock text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchworks.operators.tags import explode_tags as explode
from batchworks.plans import activity, app_events, clicks, feed, order_files, page_paths, products, profiles, quality, retail, sales, text
from batchworks.plans.erasure import ErasableClicks, closed_accounts
from batchworks.plans.loads import ProfileMerge, load_click_log
from batchworks.sources.tables import read_table, table_path
from batchworks.sources.workspace import new_run_folder
from batchworks.streaming import corrected
from batchworks.streaming import jobs as sj


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return [read_table(spark, tables_dir, n) for n in names]


# --- text ---------------------------------------------------------------------

def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.word_count(*_tables(spark, tables_dir, "text_lines"))


def line_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.line_frequency(*_tables(spark, tables_dir, "text_lines"))


def tokenize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.tokenize_text(*_tables(spark, tables_dir, "text_lines"))


def top_k_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.top_k_words(*_tables(spark, tables_dir, "text_lines"))


def top_k_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.top_k_lines(*_tables(spark, tables_dir, "text_lines"))


def file_text_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.file_text_stats(*_tables(spark, tables_dir, "text_lines"))


def word_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.word_index(*_tables(spark, tables_dir, "text_lines"))


def repeated_lines_across_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.repeated_lines_across_files(*_tables(spark, tables_dir, "text_lines"))


def tfidf_terms_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.tfidf_terms_per_file(*_tables(spark, tables_dir, "text_lines"))


def approx_heavy_hitter_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.approx_heavy_hitter_words(*_tables(spark, tables_dir, "text_lines"))


# --- flat order file ----------------------------------------------------------

def sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_by_category(spark, *_tables(spark, tables_dir, "category_orders"))


def dedupe_category_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.dedupe_category_orders(*_tables(spark, tables_dir, "category_orders"))


def returns_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.returns_report(*_tables(spark, tables_dir, "category_orders"))


def category_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.category_name_variants(*_tables(spark, tables_dir, "category_orders"))


def approx_price_quantiles_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.approx_price_quantiles_per_category(*_tables(spark, tables_dir, "category_orders"))


def sample_orders_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sample_orders_by_category(*_tables(spark, tables_dir, "category_orders"))


# --- retail star schema -------------------------------------------------------

def _star(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return _tables(spark, tables_dir, "retail_orders", "shop_customers", "product_catalog")


def enrich_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.enrich_orders(*_star(spark, tables_dir))


def customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.customer_spend(*_star(spark, tables_dir))


def discount_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.discount_report(*_tables(spark, tables_dir, "retail_orders", "product_catalog"))


def orders_with_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.orders_with_customers(*_tables(spark, tables_dir, "retail_orders", "shop_customers"))


def orphan_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.orphan_order_lines(*_star(spark, tables_dir))


def dimension_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.dimension_key_conflicts(*_tables(spark, tables_dir, "shop_customers", "product_catalog"))


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.customer_lifetime_value(*_tables(spark, tables_dir, "retail_orders"))


def daily_revenue_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.daily_revenue_by_region(*_star(spark, tables_dir))


def top_customers_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.top_customers_per_region(*_star(spark, tables_dir))


def top_products_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.top_products_per_category(*_star(spark, tables_dir))


def category_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.category_revenue_share(*_star(spark, tables_dir))


def sales_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.sales_rollup(*_star(spark, tables_dir))


def latest_order_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.latest_order_per_customer(*_tables(spark, tables_dir, "retail_orders"))


def running_units_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.running_units_per_customer(*_tables(spark, tables_dir, "retail_orders"))


def basket_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.basket_pairs(*_tables(spark, tables_dir, "retail_orders"))


def load_order_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the order files into a typed table and a quarantine table in a
    fresh folder under the checkpoint root, and returns the typed table."""
    (files,) = _tables(spark, tables_dir, "order_files")
    folder = new_run_folder(spark, "load_order_files")
    order_files.load_order_files(files, f"{folder}/orders", f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/orders")


def customer_spend_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_files.customer_spend_from_files(*_tables(spark, tables_dir, "order_files", "shop_customers", "product_catalog"))


# --- click log ----------------------------------------------------------------

def user_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    return clicks.user_sessions(*_tables(spark, tables_dir, "user_events"), gap_minutes=gap_minutes)


def user_sessions_gap10(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clicks.user_sessions(*_tables(spark, tables_dir, "user_events"), gap_minutes=10)


def sessionize_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clicks.sessionize_events(*_tables(spark, tables_dir, "user_events"))


def sessionize_events_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clicks.sessionize_events_ties(*_tables(spark, tables_dir, "user_events"))


def event_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clicks.event_gaps(*_tables(spark, tables_dir, "user_events"))


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clicks.daily_active_users(*_tables(spark, tables_dir, "user_events"))


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clicks.approx_daily_active_users(*_tables(spark, tables_dir, "user_events"))


def daily_session_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clicks.daily_session_stats(*_tables(spark, tables_dir, "user_events"))


def approx_session_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clicks.approx_session_duration_quantiles(*_tables(spark, tables_dir, "user_events"))


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clicks.page_transitions(*_tables(spark, tables_dir, "user_events"))


def conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clicks.conversion_funnel(*_tables(spark, tables_dir, "user_events"))


def weekly_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clicks.weekly_retention_cohorts(*_tables(spark, tables_dir, "user_events"))


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clicks.user_activity_summary(*_tables(spark, tables_dir, "user_events"))


# --- profiles -----------------------------------------------------------------

def cleanse_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.cleanse_profiles(*_tables(spark, tables_dir, "profile_updates"))


def latest_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.latest_profiles(*_tables(spark, tables_dir, "profile_updates"))


def profile_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.profile_change_counts(*_tables(spark, tables_dir, "profile_updates"))


def shared_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.shared_emails(*_tables(spark, tables_dir, "profile_updates"))


def identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.identity_clusters(*_tables(spark, tables_dir, "profile_updates"))


def profile_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.profile_history_scd2(*_tables(spark, tables_dir, "profile_updates"))


def clicks_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.clicks_by_city(*_tables(spark, tables_dir, "user_events", "profile_updates"))


def clicks_with_profile_at_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.clicks_with_profile_at_time(*_tables(spark, tables_dir, "user_events", "profile_updates"))


def users_without_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.users_without_profile(*_tables(spark, tables_dir, "user_events", "profile_updates"))


# --- app events ---------------------------------------------------------------

def explode_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explode(*_tables(spark, tables_dir, "app_events"))


def event_tag_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return app_events.event_tag_metrics(*_tables(spark, tables_dir, "app_events"))


def approx_unique_users_per_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return app_events.approx_unique_users_per_tag(*_tables(spark, tables_dir, "app_events"))


def dedupe_app_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return app_events.dedupe_app_events(*_tables(spark, tables_dir, "app_events"))


def country_plan_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return app_events.country_plan_metrics(*_tables(spark, tables_dir, "app_events"))


def hourly_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return app_events.hourly_event_counts(*_tables(spark, tables_dir, "app_events"))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return app_events.late_arrival_report(*_tables(spark, tables_dir, "app_events"))


def tag_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return app_events.tag_cooccurrence(*_tables(spark, tables_dir, "app_events"))


# --- JSON event feed ----------------------------------------------------------

def ingest_event_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.ingest_event_feed(*_tables(spark, tables_dir, "event_feed_lines"))


def quarantine_event_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.quarantine_event_feed(*_tables(spark, tables_dir, "event_feed_lines"))


def event_feed_tag_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.event_feed_tag_metrics(*_tables(spark, tables_dir, "event_feed_lines"))


# --- models, graphs and quality -----------------------------------------------

def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.customer_segments(*_tables(spark, tables_dir, "retail_orders"))


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.product_recommendations(*_tables(spark, tables_dir, "retail_orders", "product_catalog"))


def page_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clicks.page_rank(*_tables(spark, tables_dir, "user_events"))


def time_parse_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.time_parse_quality(*_tables(spark, tables_dir, "user_events", "profile_updates", "app_events"))


# --- jobs that maintain tables ------------------------------------------------

def click_log_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the click log into a date-partitioned table in a fresh folder
    under the checkpoint root and returns the table as written."""
    (raw,) = _tables(spark, tables_dir, "user_events")
    folder = new_run_folder(spark, "click_log_to_parquet")
    load_click_log(raw, f"{folder}/clicks", f"{folder}/quarantine", "all")
    return spark.read.parquet(f"{folder}/clicks").drop("load")


def merge_latest_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges the change log's daily batches into a fresh latest-profile
    table (several days per version) and returns the merged table."""
    (raw,) = _tables(spark, tables_dir, "profile_updates")
    merge = ProfileMerge(spark, new_run_folder(spark, "merge_latest_profiles"))
    merge.run(raw, batches_per_version=31)
    return merge.table()


# --- streaming jobs over a replay of a table ------------------------------------
# Each run streams the table's Parquet file(s) through the streaming job in a
# fresh folder under the checkpoint root and returns the job's result table.

def _stream_run(spark: SparkSession, tables_dir: str, table: str, job_name: str) -> tuple[str, str]:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return table_path(tables_dir, table), new_run_folder(spark, job_name)


def stream_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sj.word_count(spark, *_stream_run(spark, tables_dir, "text_lines", "stream_word_count"))


def stream_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sj.category_revenue(spark, *_stream_run(spark, tables_dir, "category_orders", "stream_category_revenue"))


def stream_user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sj.user_sessions(spark, *_stream_run(spark, tables_dir, "user_events", "stream_user_sessions"), close_at_end=True)


def stream_event_tag_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sj.event_tag_metrics(spark, *_stream_run(spark, tables_dir, "app_events", "stream_event_tag_metrics"))


def stream_ingest_event_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    events, _ = sj.ingest_event_feed(
        spark, *_stream_run(spark, tables_dir, "event_feed_lines", "stream_ingest_event_feed")
    )
    return events


def stream_dedupe_app_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corrected.dedupe_app_events(spark, *_stream_run(spark, tables_dir, "app_events", "stream_dedupe_app_events"))


def stream_latest_profiles_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sj.latest_profiles_upsert(
        spark, *_stream_run(spark, tables_dir, "profile_updates", "stream_latest_profiles_upsert")
    )


def stream_hourly_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corrected.hourly_event_counts(spark, *_stream_run(spark, tables_dir, "app_events", "stream_hourly_event_counts"), close_at_end=True)


def stream_sliding_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sj.sliding_page_views(spark, *_stream_run(spark, tables_dir, "user_events", "stream_sliding_page_views"), close_at_end=True)


def stream_cart_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corrected.cart_outcomes(spark, *_stream_run(spark, tables_dir, "click_uploads", "stream_cart_outcomes"), close_at_end=True)


def window_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corrected.window_corrections(spark, *_stream_run(spark, tables_dir, "click_uploads", "window_corrections"))


# --- further reports ------------------------------------------------------------

def new_vs_returning_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clicks.new_vs_returning_users(*_tables(spark, tables_dir, "user_events"))


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.status_transitions(*_tables(spark, tables_dir, "profile_updates"))


def basket_pair_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.basket_pair_lift(*_tables(spark, tables_dir, "retail_orders"))


def landing_page_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clicks.landing_page_sessions(*_tables(spark, tables_dir, "user_events"))


def peak_concurrent_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.peak_concurrent_sessions(*_tables(spark, tables_dir, "user_events"))


def rolling_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.rolling_active_users(*_tables(spark, tables_dir, "user_events"))


def sessions_by_profile_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.sessions_by_profile_state(*_tables(spark, tables_dir, "user_events", "profile_updates"))


def frequent_page_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_paths.frequent_page_paths(*_tables(spark, tables_dir, "user_events"))


def similar_product_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.similar_product_names(*_tables(spark, tables_dir, "product_catalog"))


def product_views_to_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_views_to_sales(*_tables(spark, tables_dir, "user_events", "retail_orders", "product_catalog"))


def erase_closed_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the click log in a fresh folder under the checkpoint root, erases the
    users whose account is closed, and returns the table as it is then."""
    log, changes = _tables(spark, tables_dir, "user_events", "profile_updates")
    stored = ErasableClicks(spark, new_run_folder(spark, "erase_closed_accounts"))
    stored.store(log)
    stored.erase(closed_accounts(changes))
    return stored.read()
