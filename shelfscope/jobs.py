"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

A data folder holds ``dump_lines.parquet`` (a batch of dump text, one row per
line) and the seven stored catalog tables (``product.parquet``, ...). Jobs that
write (loads, deletes, quarantines) write under a fresh folder below the
session's ``spark.checkpoint.dir`` and never modify the data folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators import extract as X
from shelfscope.operators import normalize as N
from shelfscope.operators import strict as S
from shelfscope.operators.integrity import cascade_delete as _cascade
from shelfscope.operators.integrity import check_constraints as _check_constraints
from shelfscope.operators.integrity import check_staged_rows as _check_staged_rows
from shelfscope.operators.records import lenient_lines
from shelfscope.plans import batch as B
from shelfscope.plans import graph as G
from shelfscope.plans import model as M
from shelfscope.plans import patterns as P
from shelfscope.plans import reports as R
from shelfscope.plans import sketches as K
from shelfscope.plans.backtest import backtest_recommendations as _backtest
from shelfscope.plans.fair_ratings import adjusted_product_ratings as adjusted_ratings
from shelfscope.plans.printed import printed_reports as _printed_reports
from shelfscope.plans.running import reviewer_counts, top_reviewers
from shelfscope.plans.recommend import recommend_products as _recommend_products
from shelfscope.session import new_work_dir
from shelfscope.sources import catalog as C
from shelfscope.sources import maintenance as U
from shelfscope.sources.dump import read_dump_lines, write_dump_files
from shelfscope.sources.export import export_dump as _export_dump
from shelfscope.streaming import reviews as ST
from shelfscope.streaming.dump_loader import products_with_group_names, start_dump_loader


def _dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dump_lines(spark, f"{data_dir}/dump_lines.parquet")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lenient_lines(_dump(spark, data_dir))


def _catalog(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return C.read_catalog(spark, data_dir)


def _staged(spark: SparkSession, data_dir: str) -> C.Staging:
    return C.stage_dump(_dump(spark, data_dir))


# --------------------------------------------------------------------------
# Dump parsing
# --------------------------------------------------------------------------


def read_dump_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.read_dump_records(_lines(spark, data_dir))


def extract_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.extract_products(_lines(spark, data_dir))


def extract_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.extract_similar(_lines(spark, data_dir))


def extract_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.extract_categories(_lines(spark, data_dir))


def extract_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.extract_reviews(_lines(spark, data_dir))


def rejected_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected review lines; written with their text to a quarantine folder."""
    folder = new_work_dir(spark, "quarantine") + "/review_lines.parquet"
    X.rejected_review_lines(_lines(spark, data_dir), with_text=True).write.parquet(folder)
    return spark.read.parquet(folder).select("file_name", "line_no", "asin", "reason")


def _staged_once(spark: SparkSession, data_dir: str) -> C.Staging:
    """Staged rows parsed once and written to the checkpoint folder, for jobs that
    read several staged outputs (so the dump is not parsed once per output)."""
    return C.materialize_staging(_dump(spark, data_dir), new_work_dir(spark, "staging"))


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _staged_once(spark, data_dir)
    return N.load_summary(s.products, s.similar, s.categories, s.reviews)


def check_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _staged_once(spark, data_dir)
    return _check_staged_rows(s.products, s.similar, s.categories, s.reviews)


# --------------------------------------------------------------------------
# Normalisation of one batch
# --------------------------------------------------------------------------


def build_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.build_groups(_staged(spark, data_dir).products)


def build_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.build_products(_staged(spark, data_dir).products)


def build_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.build_customers(_staged(spark, data_dir).reviews)


def build_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.build_categories(_staged(spark, data_dir).categories)


def build_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _staged(spark, data_dir)
    return N.build_product_categories(s.categories, N.build_products(s.products))


def build_similar_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _staged(spark, data_dir)
    return N.build_similar_edges(s.similar, s.products)


def build_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _staged(spark, data_dir)
    return N.build_reviews(s.reviews, N.build_products(s.products))


# --------------------------------------------------------------------------
# Catalog storage
# --------------------------------------------------------------------------


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.catalog_counts(_catalog(spark, data_dir))


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "catalog")
    return C.load_catalog(spark, _dump(spark, data_dir), root)


def _extended(spark: SparkSession, data_dir: str) -> str:
    """A new catalog that holds the stored one, whose files stay where they are."""
    root = new_work_dir(spark, "catalog")
    C.extend_catalog(spark, data_dir, root)
    return root


def append_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _extended(spark, data_dir)
    return C.append_catalog(spark, _dump(spark, data_dir), root)


def replace_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _extended(spark, data_dir)
    return C.replace_catalog(spark, _dump(spark, data_dir), root)


def top_reviewers_after_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top reviewers per group once a dump is appended: the counts before it, brought up to date."""
    root = _extended(spark, data_dir)
    reviewer_counts(spark, root)
    C.append_catalog(spark, _dump(spark, data_dir), root)
    return top_reviewers(spark, root)


def stream_load_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every dump file through a watched folder; return the products with their groups."""
    root, work = _extended(spark, data_dir), new_work_dir(spark, "stream_load_dump")
    write_dump_files(_dump(spark, data_dir), f"{work}/incoming")
    start_dump_loader(spark, f"{work}/incoming", root, f"{work}/checkpoint").awaitTermination()
    return products_with_group_names(spark, root)


def delete_customers_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete customers with an impossible rating and categories without a numbered name.

    The catalog without them is written anew; returned are the rows left and deleted per table.
    """
    t = _catalog(spark, data_dir)
    customers = t["review"].filter("rating < 1 or rating > 5").select("customer_id") \
        .join(t["reviewer"], "customer_id", "left_semi")
    categories = t["category"].filter(~F.col("name").contains("["))
    root = new_work_dir(spark, "catalog")
    C.write_catalog(_cascade(t, customers=customers, categories=categories), root)
    left = C.catalog_counts(C.read_catalog(spark, root))
    return left.join(C.catalog_counts(t, "n_before"), "table_name") \
        .select("table_name", "n_rows", (F.col("n_before") - F.col("n_rows")).alias("n_deleted"))


def update_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored products after the dump's newer titles, ranks and groups were taken over."""
    return U.update_products(spark, _dump(spark, data_dir), _extended(spark, data_dir))


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dump files one after another; return what each added to every table."""
    return U.load_files_in_order(spark, _dump(spark, data_dir), _extended(spark, data_dir))


def undo_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all dump files one after another, then take the first one back out; return what that changed."""
    root, dump = _extended(spark, data_dir), _dump(spark, data_dir)
    U.load_files_in_order(spark, dump, root)
    return U.undo_file(spark, root, dump.agg(F.min("file_name")).first()[0])


def repair_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a catalog in which all rules hold; return the rows kept and removed per table."""
    return U.repair_catalog(_catalog(spark, data_dir), new_work_dir(spark, "catalog"))


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions of every product, the dump's files applied one after another, written as a table."""
    t, target = _catalog(spark, data_dir), new_work_dir(spark, "product_history")
    U.product_history(_dump(spark, data_dir), t["product"], t["product_group"]).write.parquet(target)
    return spark.read.parquet(target)


def compact_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the stored catalog in few files arranged by product; return rows and files per table."""
    return U.compact_catalog(spark, _extended(spark, data_dir))


def export_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored catalog written as dump text; returns its lines."""
    return _export_dump(_catalog(spark, data_dir), new_work_dir(spark, "export_dump"))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return _check_constraints(_catalog(spark, data_dir))


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete every product without a title; write the new catalog; return its counts."""
    t = _catalog(spark, data_dir)
    root = new_work_dir(spark, "catalog")
    C.write_catalog(_cascade(t, t["product"].filter(F.col("title").isNull())), root)
    return C.catalog_counts(C.read_catalog(spark, root))


# --------------------------------------------------------------------------
# Reports
# --------------------------------------------------------------------------


def top_positive_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_positive_reviews(_catalog(spark, data_dir)["review"])


def top_negative_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_negative_reviews(_catalog(spark, data_dir)["review"])


def better_selling_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _catalog(spark, data_dir)
    return R.better_selling_similar(t["product_similar"], t["product"])


def daily_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_avg_rating(_catalog(spark, data_dir)["review"])


def top_sellers_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _catalog(spark, data_dir)
    return R.top_sellers_by_group(t["product"], t["product_group"])


def most_useful_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _catalog(spark, data_dir)
    return R.most_useful_products(t["review"], t["product"])


def most_useful_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _catalog(spark, data_dir)
    return R.most_useful_categories(t["review"], t["product_category"], t["category"])


def top_reviewers_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _catalog(spark, data_dir)
    return R.top_reviewers_by_group(t["review"], t["product"], t["product_group"])


def product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.as_report_rows(R.product_report(_catalog(spark, data_dir)))


def catalog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.as_report_rows(R.catalog_report(_catalog(spark, data_dir)))


def printed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report as the lines of a text table, the first four for the most reviewed product."""
    return _printed_reports(_catalog(spark, data_dir))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _catalog(spark, data_dir)
    return _recommend_products(t["review"], t["product_similar"], t["product"])


def top_positive_reviews_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_positive_reviews_all(_catalog(spark, data_dir)["review"])


def top_negative_reviews_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_negative_reviews_all(_catalog(spark, data_dir)["review"])


def better_selling_similar_all(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _catalog(spark, data_dir)
    return R.better_selling_similar_all(t["product_similar"], t["product"])


def daily_avg_rating_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_avg_rating_all(_catalog(spark, data_dir)["review"])


def product_usefulness_all(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _catalog(spark, data_dir)
    return R.product_usefulness_all(t["review"], t["product"])


def category_usefulness_all(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _catalog(spark, data_dir)
    return R.category_usefulness_all(t["review"], t["product_category"], t["category"])


def group_reviewer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _catalog(spark, data_dir)
    return R.group_reviewer_counts(t["review"], t["product"], t["product_group"])


# --------------------------------------------------------------------------
# Strict dialect and the flat layout
# --------------------------------------------------------------------------


def _strict(spark: SparkSession, data_dir: str) -> S.StrictDump:
    return S.StrictDump(_dump(spark, data_dir))


def extract_similar_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.extract_similar_capped(_strict(spark, data_dir))


def extract_category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.extract_category_paths(_strict(spark, data_dir))


def extract_reviews_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.extract_reviews_strict(_strict(spark, data_dir)).drop("record_line")


def extract_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.extract_nested(_strict(spark, data_dir))


def build_flat_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six flat tables and a width report; return the products table.

    The strict lines are parsed once (persisted while the tables are written)
    and the six tables are written as concurrent jobs.
    """
    root = new_work_dir(spark, "flat")
    sd = _strict(spark, data_dir).persist()
    try:
        tables = S.flat_layout(sd)
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            done = [pool.submit(df.write.parquet, f"{root}/{name}.parquet")
                    for name, df in tables.items()]
            for f in done:
                f.result()
    finally:
        sd.unpersist()
    written = {name: spark.read.parquet(f"{root}/{name}.parquet") for name in tables}
    S.flat_layout_report(written).write.parquet(f"{root}/_width_report.parquet")
    return written["products"]


# --------------------------------------------------------------------------
# Batch checks
# --------------------------------------------------------------------------


def dump_catalog_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _catalog(spark, data_dir)
    batch = N.build_products(_staged(spark, data_dir).products)
    return B.dump_catalog_diff(batch, t["product"], t["product_group"])


def repeated_dump_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.repeated_dump_products(_staged(spark, data_dir).products)


def dangling_similar_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _staged(spark, data_dir)
    return B.dangling_similar_ids(s.similar, s.products, _catalog(spark, data_dir)["product"])


def category_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.category_hierarchy(_lines(spark, data_dir))


# --------------------------------------------------------------------------
# Link graph, sketches and the rating model
# --------------------------------------------------------------------------


def mutual_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.mutual_similar_pairs(_catalog(spark, data_dir)["product_similar"])


def similar_components(spark: SparkSession, data_dir: str) -> DataFrame:
    new_work_dir(spark, "components")  # makes sure a checkpoint folder is configured
    t = _catalog(spark, data_dir)
    return G.similar_components(t["product"], t["product_similar"])


def similar_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    new_work_dir(spark, "pagerank")
    t = _catalog(spark, data_dir)
    return G.similar_pagerank(t["product"], t["product_similar"])


def approx_distinct_reviewers_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _catalog(spark, data_dir)
    return K.approx_distinct_reviewers_by_group(t["review"], t["product"], t["product_group"])


def approx_salesrank_quantiles_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _catalog(spark, data_dir)
    return K.approx_salesrank_quantiles_by_group(t["product"], t["product_group"])


def approx_top_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.approx_top_reviewers(_catalog(spark, data_dir)["review"])


def adjusted_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product scores without the leniency or harshness of their reviewers."""
    return adjusted_ratings(_catalog(spark, data_dir)["review"])


def rating_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.rating_shifts(_catalog(spark, data_dir)["review"])


def review_core(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.review_core(_catalog(spark, data_dir)["review"])


def backtest_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _catalog(spark, data_dir)
    return _backtest(t["review"], t["product_similar"], t["product"])


def rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on reviews before 2006, save the model, predict the later held-out reviews."""
    folder = new_work_dir(spark, "rating_model")
    return M.rating_predictions(_catalog(spark, data_dir)["review"], folder)


# --------------------------------------------------------------------------
# Streaming over the review table
# --------------------------------------------------------------------------


def _review_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    # A glob keeps the file source happy when the table is a single file.
    return ST.review_stream(spark, f"{data_dir}/{{review.parquet}}")


def stream_daily_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_daily_avg_rating")
    ST.start_daily_avg_rating(_review_stream(spark, data_dir), f"{work}/out",
                              f"{work}/checkpoint").awaitTermination()
    return ST.daily_avg_rating_table(spark, f"{work}/out")


def stream_snapshot_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily ratings read from a snapshot, taken half-way through the stream, and the updates after it.

    The review table is dealt over many files first, which arrive in four or more micro-batches.
    """
    work = new_work_dir(spark, "stream_snapshot_reads")
    files = max(4, int(spark.conf.get("spark.sql.shuffle.partitions")))
    _catalog(spark, data_dir)["review"].repartition(files).write.parquet(f"{work}/incoming")
    ST.start_daily_avg_rating(ST.review_stream(spark, f"{work}/incoming", files // 4), f"{work}/out",
                              f"{work}/checkpoint", compact_every=3).awaitTermination()
    return ST.daily_avg_rating_table(spark, f"{work}/out")


def stream_top_reviewers_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_top_reviewers")
    t = _catalog(spark, data_dir)
    ST.start_group_reviewer_counts(_review_stream(spark, data_dir), t["product"],
                                   t["product_group"], f"{work}/out",
                                   f"{work}/checkpoint").awaitTermination()
    return ST.top_reviewers_table(spark, f"{work}/out")


def stream_reviews_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_reviews_per_day")
    ST.start_reviews_per_day(_review_stream(spark, data_dir), f"{work}/out",
                             f"{work}/checkpoint").awaitTermination()
    return ST.reviews_per_day_table(spark, f"{work}/out")


def stream_review_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows with their reason; passing rows go to a clean table beside them."""
    work = new_work_dir(spark, "stream_review_validation")
    t = _catalog(spark, data_dir)
    ST.start_review_validation(_review_stream(spark, data_dir), t["product"], t["reviewer"],
                               f"{work}/clean", f"{work}/quarantine",
                               f"{work}/checkpoint").awaitTermination()
    return ST.quarantine_table(spark, f"{work}/quarantine")


def group_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _catalog(spark, data_dir)
    return R.group_rating_histogram(t["review"], t["product"], t["product_group"])


def monthly_group_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _catalog(spark, data_dir)
    return R.monthly_group_activity(t["review"], t["product"], t["product_group"])
