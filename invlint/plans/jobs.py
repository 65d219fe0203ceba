"""Runnable jobs: each takes a Spark session and the folder holding the stored tables.

Every job scans the Parquet tables under ``root`` (``<root>/<table>.parquet``) with their declared
schemas and returns a DataFrame; jobs that store results write them under the store named by
``invlint.sources.store.store_root``. Time-dependent jobs use ``AS_OF``.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invlint.functions.parsing import age_millis, capture_text, lenient_real as read_real, parse_instant, whole_days
from invlint.operators.checks import union_all
from invlint.plans import boms, consistency, duplicates, feed, formats, history, integrity, learning, merging, register, remediation, reports, snapshot
from invlint.plans.detectors import Options, run_detector
from invlint.streaming import feed_stream
from invlint.sources.store import append_table, cut_lineage, is_file, joins_filtered, read_stored, source_store, write_table
from invlint.sources.tables import KEY_COLUMN, load_report, load_tables as scan_tables, read_table

AS_OF = "2026-07-01T00:00:00Z"
OPTIONS = Options(as_of=AS_OF)
# Capture times of the runs that issues_history compares.
HISTORY_RUNS = ("2026-06-01T00:00:00Z", "2026-06-15T00:00:00Z", AS_OF)


def release_store(spark: SparkSession, root: str) -> str:
    """The store a job keeps its release tables in, one per source folder."""
    return source_store(spark, "release", root)


def _detect(name: str, spark: SparkSession, root: str) -> DataFrame:
    return run_detector(name, scan_tables(spark, root), OPTIONS)


# The fourteen detectors of the rule pack.


def products_missing_cost(spark: SparkSession, root: str) -> DataFrame:
    """Active products whose highest vendor cost is absent or zero."""
    return _detect("products_missing_cost", spark, root)


def products_duplicate_names(spark: SparkSession, root: str) -> DataFrame:
    """Products sharing an exact name, with the group size, in report order."""
    return _detect("products_duplicate_names", spark, root)


def products_no_vendor(spark: SparkSession, root: str) -> DataFrame:
    """Active stock-type products with no vendor link."""
    return _detect("products_no_vendor", spark, root)


def products_orphaned_boms(spark: SparkSession, root: str) -> DataFrame:
    """BOM rows of active parents whose component is missing or inactive."""
    return _detect("products_orphaned_boms", spark, root)


def products_inactive_in_active_boms(spark: SparkSession, root: str) -> DataFrame:
    """Inactive components of active parents, with usage count and parent names."""
    return _detect("products_inactive_in_active_boms", spark, root)


def products_inconsistent_units(spark: SparkSession, root: str) -> DataFrame:
    """BOM rows whose unit differs from the component's standard unit."""
    return _detect("products_inconsistent_units", spark, root)


def vendors_no_products(spark: SparkSession, root: str) -> DataFrame:
    """Vendors no vendor item links to."""
    return _detect("vendors_no_products", spark, root)


def vendors_duplicate_names(spark: SparkSession, root: str) -> DataFrame:
    """Vendors sharing an exact name, with the group size, in report order."""
    return _detect("vendors_duplicate_names", spark, root)


def customers_duplicate_names(spark: SparkSession, root: str) -> DataFrame:
    """Customers sharing an exact name, with the group size, in report order."""
    return _detect("customers_duplicate_names", spark, root)


def customers_no_orders(spark: SparkSession, root: str) -> DataFrame:
    """Customers with no sales order."""
    return _detect("customers_no_orders", spark, root)


def orders_stale_draft(spark: SparkSession, root: str) -> DataFrame:
    """Draft orders more than 30 days old at AS_OF."""
    return _detect("orders_stale_draft", spark, root)


def orders_orphaned_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of open orders whose product is missing or inactive."""
    return _detect("orders_orphaned_lines", spark, root)


def inventory_negative_stock(spark: SparkSession, root: str) -> DataFrame:
    """Stock lines with a quantity below zero."""
    return _detect("inventory_negative_stock", spark, root)


def inventory_phantom_stock(spark: SparkSession, root: str) -> DataFrame:
    """Positive stock at inactive locations."""
    return _detect("inventory_phantom_stock", spark, root)


# Loading and the rule pack's value readers.


def load_tables(spark: SparkSession, root: str) -> DataFrame:
    """One row per entity table: table_name, row_count, column_count."""
    return load_report(scan_tables(spark, root))


def lenient_real(spark: SparkSession, root: str) -> DataFrame:
    """Every cost and stock-quantity text with the number the rule pack reads from it."""
    t = scan_tables(spark, root, ["vendor_items", "inventory_lines"])
    parts = [
        t[table].select(
            F.lit(table).alias("source_table"),
            F.col(key).alias("record_id"),
            F.col(column).alias("raw_text"),
            read_real(column).alias("value"),
        )
        for table, key, column in (
            ("vendor_items", "vendor_item_id", "cost"),
            ("inventory_lines", "inventory_line_id", "quantity_on_hand"),
        )
    ]
    return union_all(parts)


def order_age_days(spark: SparkSession, root: str) -> DataFrame:
    """Every order's date read as an instant, with its age at AS_OF in ms and whole days."""
    t = scan_tables(spark, root, ["purchase_orders", "sales_orders"])
    parts = []
    for table, key, kind in (
        ("purchase_orders", "purchase_order_id", "PO"),
        ("sales_orders", "sales_order_id", "SO"),
    ):
        instant = parse_instant("order_date")
        age = age_millis(instant, AS_OF)
        parts.append(
            t[table].select(
                F.col(key).alias("order_id"),
                F.lit(kind).alias("order_type"),
                "order_date",
                instant.alias("order_instant"),
                age.alias("age_ms"),
                whole_days(age).alias("days_old"),
            )
        )
    return union_all(parts)


# Views, snapshots, summary and ranking.


def issue_views_sql(spark: SparkSession, root: str) -> DataFrame:
    """Register the fourteen detector views (twice, to show it replaces) and count each by name."""
    tables = scan_tables(spark, root)
    snapshot.register_views(spark, tables, OPTIONS)
    names = snapshot.register_views(spark, tables, OPTIONS)
    return snapshot.view_counts(spark, names)


def issues_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Replace the fourteen stored snapshots and return their rows in one shape."""
    store = release_store(spark, root)
    snapshot.write_snapshots(scan_tables(spark, root), store, OPTIONS)
    return snapshot.snapshot_findings(spark, store)


def issues_summary(spark: SparkSession, root: str) -> DataFrame:
    """Replace the snapshots, then count them into the stored summary and return it."""
    store = release_store(spark, root)
    snapshot.write_snapshots(scan_tables(spark, root), store, OPTIONS)
    return snapshot.write_summary(spark, store, OPTIONS)


def release_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The whole release run at AS_OF; returns the ranking."""
    return snapshot.release(spark, scan_tables(spark, root), release_store(spark, root), AS_OF)


def issues_history(spark: SparkSession, root: str) -> DataFrame:
    """Finding counts of three release runs, each on the tables as the change feed left them by then.

    The last run is made again, as after a failure, which replaces its rows.
    """
    tables = scan_tables(spark, root)
    changes = read_table(spark, root, "record_changes")
    store = source_store(spark, "history", root)
    for as_of in (*HISTORY_RUNS, HISTORY_RUNS[-1]):
        earlier = changes.where(F.col("changed_at") < F.lit(as_of).cast("timestamp"))
        counts = _counts_after(spark, tables, earlier, Options(as_of=as_of))
        with joins_filtered(spark):
            history = snapshot.append_history(spark, counts.withColumn("captured_at", F.lit(capture_text(as_of))), store)
    return history.where(F.col("captured_at").isin([capture_text(as_of) for as_of in HISTORY_RUNS]))


def issue_register(spark: SparkSession, root: str) -> DataFrame:
    """Every finding of the runs of ``issues_history``: when first and last seen, and whether still open."""
    tables = scan_tables(spark, root)
    changes = read_table(spark, root, "record_changes")
    store = source_store(spark, "register", root)
    for as_of in HISTORY_RUNS:
        earlier = changes.where(F.col("changed_at") < F.lit(as_of).cast("timestamp"))
        merged = {name: cut_lineage(spark, table) for name, table in feed.merge_feed(tables, earlier).items()}
        found = register.distinct_findings({**tables, **merged}, Options(as_of=as_of))
        known = register.update_register(spark, found, store, as_of)
    return known


def findings_hidden_by_format(spark: SparkSession, root: str) -> DataFrame:
    """Findings missed, or wrongly made, only because a status, type, unit or number is written in another form."""
    return formats.findings_hidden_by_format(scan_tables(spark, root), OPTIONS)


def issues_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Detectors by number of findings, largest first, after a release run."""
    return release_snapshot(spark, root)


# Multi-level BOM reports.


def bom_explosion(spark: SparkSession, root: str) -> DataFrame:
    """Every component reachable from every BOM parent, with its shortest depth."""
    return boms.bom_explosion(spark, scan_tables(spark, root, ["item_boms"]))


def bom_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Products that are, at some depth, a component of themselves."""
    return boms.bom_cycles(spark, scan_tables(spark, root, ["item_boms", "products"]))


def bom_depth(spark: SparkSession, root: str) -> DataFrame:
    """Levels below each BOM parent, marking those whose structure loops."""
    return boms.bom_depth(spark, scan_tables(spark, root, ["item_boms"]))


def deep_inactive_components(spark: SparkSession, root: str) -> DataFrame:
    """Missing or inactive components at any depth inside active products."""
    return boms.deep_inactive_components(spark, scan_tables(spark, root, ["item_boms", "products"]))


def component_where_used(spark: SparkSession, root: str) -> DataFrame:
    """Top-level products containing each component at any depth."""
    return boms.component_where_used(spark, scan_tables(spark, root, ["item_boms", "products"]))


def bom_cost_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Each BOM parent's cost from its parts through every level, against its own vendor cost."""
    return boms.bom_cost_rollup(spark, scan_tables(spark, root, ["item_boms", "products", "vendor_items"]))


def retirable_products(spark: SparkSession, root: str) -> DataFrame:
    """Active products that no open order needs, directly or inside a kit."""
    return boms.retirable_products(spark, scan_tables(spark, root), OPTIONS)


def bom_self_references(spark: SparkSession, root: str) -> DataFrame:
    """BOM rows whose component is their own parent."""
    return boms.bom_self_references(scan_tables(spark, root, ["item_boms", "products"]))


def boms_missing_parent(spark: SparkSession, root: str) -> DataFrame:
    """BOM rows whose parent is NULL or missing."""
    return boms.boms_missing_parent(scan_tables(spark, root, ["item_boms", "products"]))


# Merge review.

_PARTIES = ["products", "vendor_accounts", "customers"]


def duplicate_name_groups(spark: SparkSession, root: str) -> DataFrame:
    """One row per exactly repeated party name, with its members."""
    return duplicates.duplicate_name_groups(scan_tables(spark, root, _PARTIES))


def normalized_duplicate_names(spark: SparkSession, root: str) -> DataFrame:
    """Parties whose names match ignoring case, spacing and Unicode form."""
    return duplicates.normalized_duplicate_names(scan_tables(spark, root, _PARTIES))


def products_duplicate_skus(spark: SparkSession, root: str) -> DataFrame:
    """Products sharing a stock code."""
    return duplicates.products_duplicate_skus(scan_tables(spark, root, ["products"]))


def duplicate_party_codes(spark: SparkSession, root: str) -> DataFrame:
    """Vendors and customers sharing a code within their table."""
    return duplicates.duplicate_party_codes(scan_tables(spark, root, _PARTIES[1:]))


def duplicate_vendor_links(spark: SparkSession, root: str) -> DataFrame:
    """Vendor-product pairs linked more than once."""
    return duplicates.duplicate_vendor_links(scan_tables(spark, root, ["vendor_items"]))


def duplicate_order_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Order numbers used by more than one order of a kind."""
    return duplicates.duplicate_order_numbers(scan_tables(spark, root, ["purchase_orders", "sales_orders"]))


def duplicate_entity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Products grouped transitively by shared name or stock code."""
    return duplicates.duplicate_entity_clusters(spark, scan_tables(spark, root, ["products"]))


def near_duplicate_names(spark: SparkSession, root: str) -> DataFrame:
    """Each product's nearest differently-normalized name at trigram Jaccard 0.8 or more."""
    return duplicates.near_duplicate_names(scan_tables(spark, root, ["products"]))


def merge_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Merge all products, vendors and customers that share an exact name; one row per changed cell."""
    tables = scan_tables(spark, root)
    merges = {name: merging.same_name_merges(tables[name], KEY_COLUMN[name]) for name in _PARTIES}
    return merging.merge_records(spark, tables, merges, source_store(spark, "merge", root), capture_text(AS_OF))


# Resolve stage.


def remediation_store(spark: SparkSession, root: str) -> str:
    """The store of the resolve jobs, one per source folder."""
    return source_store(spark, "resolve", root)


def apply_fixes(spark: SparkSession, root: str) -> DataFrame:
    """Zero every negative stock quantity, store the corrected inventory_lines and return it."""
    tables = scan_tables(spark, root, ["inventory_lines", "products", "locations"])
    fixes = remediation.negative_stock_fixes(tables, OPTIONS)
    fixed = remediation.apply_fixes(tables["inventory_lines"], "inventory_line_id", fixes)
    store = remediation_store(spark, root)
    write_table(fixed, store, "inventory_lines")
    return read_stored(spark, store, "inventory_lines")


def resolve_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Fix negative stock, log the changes and re-snapshot; counts before and after."""
    return remediation.resolve_cycle(
        spark, scan_tables(spark, root), remediation_store(spark, root), AS_OF, OPTIONS
    )


def issues_delta(spark: SparkSession, root: str) -> DataFrame:
    """Findings new, resolved or persisting between the original run and the resolved one."""
    tables = scan_tables(spark, root)
    first = source_store(spark, "delta-before", root)
    snapshot.release(spark, tables, first, AS_OF, OPTIONS)
    second = remediation_store(spark, root)
    remediation.resolve_cycle(spark, tables, second, AS_OF, OPTIONS, released=first)
    return snapshot.snapshot_delta(
        snapshot.snapshot_findings(spark, first), snapshot.snapshot_findings(spark, second)
    )


# Integrity reports: what the detectors skip over.


def referential_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """NULL and dangling references of every foreign key column."""
    return integrity.referential_integrity_report(scan_tables(spark, root))


def consistent_release(spark: SparkSession, root: str) -> DataFrame:
    """Store a release in which every reference resolves; one row per broken reference of a row left out."""
    return consistency.write_consistent_release(spark, scan_tables(spark, root), source_store(spark, "consistent", root))


def orders_missing_counterparty(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose vendor or customer is NULL or unknown."""
    return integrity.orders_missing_counterparty(
        scan_tables(spark, root, ["purchase_orders", "vendor_accounts", "sales_orders", "customers"])
    )


def orders_headerless_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines whose header is NULL or missing."""
    return integrity.orders_headerless_lines(
        scan_tables(spark, root, ["purchase_order_lines", "purchase_orders", "sales_order_lines", "sales_orders"])
    )


def inventory_unmatched_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stock lines whose product or location is NULL or missing."""
    return integrity.inventory_unmatched_lines(scan_tables(spark, root, ["inventory_lines", "products", "locations"]))


def vendor_items_dangling(spark: SparkSession, root: str) -> DataFrame:
    """Vendor item links whose vendor or product is NULL or missing."""
    return integrity.vendor_items_dangling(scan_tables(spark, root, ["vendor_items", "vendor_accounts", "products"]))


def unparsable_order_dates(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose date text is present but unreadable."""
    return integrity.unparsable_order_dates(scan_tables(spark, root, ["purchase_orders", "sales_orders"]))


def future_dated_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders dated after AS_OF."""
    return integrity.future_dated_orders(scan_tables(spark, root, ["purchase_orders", "sales_orders"]), AS_OF)


def nonplain_numeric_text(spark: SparkSession, root: str) -> DataFrame:
    """Cost and quantity texts that are not plain decimal numbers."""
    return integrity.nonplain_numeric_text(scan_tables(spark, root, ["vendor_items", "inventory_lines"]))


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL, empty, blank and distinct counts of every declared column."""
    return integrity.column_null_profile(spark, scan_tables(spark, root))


# Cross-detector reports, estimates and samples.


def product_net_stock(spark: SparkSession, root: str) -> DataFrame:
    """Net stock quantity per product id over all of its lines."""
    return reports.product_net_stock(scan_tables(spark, root, ["inventory_lines", "locations"]))


def products_negative_net_stock(spark: SparkSession, root: str) -> DataFrame:
    """Known products whose stock at known locations nets below zero."""
    return reports.products_negative_net_stock(scan_tables(spark, root, ["inventory_lines", "products", "locations"]))


def record_issue_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per flagged product, the detectors that flag it."""
    return reports.record_issue_matrix(scan_tables(spark, root), OPTIONS)


def entity_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per entity table, the share of records its detectors flag."""
    return reports.entity_quality_scorecard(scan_tables(spark, root), OPTIONS)


def approx_distinct_names(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct names of products, vendors and customers."""
    return reports.approx_distinct_names(scan_tables(spark, root, ["products", "vendor_accounts", "customers"]))


def approx_order_age_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile order age per order type and status."""
    return reports.approx_order_age_quantiles(scan_tables(spark, root, ["purchase_orders", "sales_orders"]), AS_OF)


def approx_hot_products(spark: SparkSession, root: str) -> DataFrame:
    """Products on at least 1% of all order lines."""
    return reports.approx_hot_products(scan_tables(spark, root, ["purchase_order_lines", "sales_order_lines"]))


def review_sample(spark: SparkSession, root: str) -> DataFrame:
    """A seeded sample of 20 findings per detector for review."""
    return reports.review_sample(scan_tables(spark, root), k=20, seed=7, options=OPTIONS)


# The change feed, merged in batch.


def feed_store(spark: SparkSession, root: str) -> str:
    """The store of the change-feed jobs, one per source folder."""
    return source_store(spark, "feed", root)


def change_feed_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge the feed into products, inventory_lines and sales_orders; store them and the quarantine."""
    tables = scan_tables(spark, root, list(feed.FEED_ENTITIES))
    changes = read_table(spark, root, "record_changes")
    store = feed_store(spark, root)
    write_table(feed.quarantine(changes), store, "quarantine")
    for entity, merged in feed.merge_feed(tables, changes).items():
        write_table(merged, store, entity)
    return read_stored(spark, store, "products")


def feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Feed changes that fail validation, one reason each; stored as the quarantine table."""
    store = feed_store(spark, root)
    write_table(feed.quarantine(read_table(spark, root, "record_changes")), store, "quarantine")
    return read_stored(spark, store, "quarantine")


def _counts_after(spark: SparkSession, tables: dict[str, DataFrame], changes: DataFrame, options: Options) -> DataFrame:
    """Finding counts after ``changes``; merged tables are stored once, as many detectors read them."""
    merged = {name: cut_lineage(spark, table) for name, table in feed.merge_feed(tables, changes).items()}
    return feed.detector_counts({**tables, **merged}, options)


def merged_issues_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each detector's finding count on the tables after the feed is merged."""
    return _counts_after(spark, scan_tables(spark, root), read_table(spark, root, "record_changes"), OPTIONS)


def sync_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows for every product cell the feed merge changes, appended to the audit log."""
    products = scan_tables(spark, root, ["products"])["products"]
    valid = feed.valid_changes(read_table(spark, root, "record_changes"))
    deciding = feed.deciding_changes(valid, "products")
    merged = feed.merge_entity(products, deciding, "products")
    store = feed_store(spark, root)
    write_table(merged, store, "products_synced")
    rows = remediation.changelog(
        products,
        read_stored(spark, store, "products_synced"),
        "product_id",
        change_times=deciding.select("record_id", "changed_at"),
    )
    append_table(rows, store, remediation.CHANGELOG_TABLE)
    return rows


def record_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every stock line with its period; those of products and sales orders are stored too."""
    tables = scan_tables(spark, root, list(feed.FEED_ENTITIES))
    store = feed_store(spark, root)
    for entity, versions in history.record_histories(tables, read_table(spark, root, "record_changes")).items():
        write_table(versions, store, f"{entity}_history")
    return read_stored(spark, store, "inventory_lines_history")


# The change feed read as a stream.


def feed_source(spark: SparkSession, root: str) -> str:
    """The feed's stream source: its folder, or a glob naming exactly its one file."""
    path = posixpath.join(root, "record_changes.parquet")
    return posixpath.join(root, "[r]ecord_changes.parquet") if is_file(spark, path) else path


def stream_store(spark: SparkSession, root: str) -> str:
    """The store (tables and checkpoints) of the stream jobs, one per source folder."""
    return source_store(spark, "stream", root)


def _distinct_feed(spark: SparkSession, root: str) -> str:
    store = stream_store(spark, root)
    feed_stream.dedup_feed(spark, feed_source(spark, root), store)
    return store


def feed_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The feed with redelivered copies dropped, kept current by a restartable stream."""
    return feed_stream.dedup_feed(spark, feed_source(spark, root), stream_store(spark, root))


def stream_negative_stock_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts for stock changes that set a negative quantity."""
    store = _distinct_feed(spark, root)
    return feed_stream.stock_alerts(spark, store, read_table(spark, root, "locations"), "negative")


def stream_phantom_stock_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts for stock changes that put positive stock at an inactive location."""
    store = _distinct_feed(spark, root)
    return feed_stream.stock_alerts(spark, store, read_table(spark, root, "locations"), "phantom")


def stream_change_counts_windowed(spark: SparkSession, root: str) -> DataFrame:
    """Feed changes per entity and event-time hour, accepting rows up to 72 hours late."""
    return feed_stream.change_counts_windowed(spark, _distinct_feed(spark, root))


def stream_late_changes(spark: SparkSession, root: str) -> DataFrame:
    """Feed changes that arrive after a newer change of the same record."""
    return feed_stream.late_changes(spark, _distinct_feed(spark, root))


def change_feed_stream(spark: SparkSession, root: str) -> DataFrame:
    """inventory_lines kept current from the feed read as a restartable stream."""
    store = _distinct_feed(spark, root)
    return feed_stream.merge_stream(spark, store, read_table(spark, root, "inventory_lines"))


# Learned and scored reviews.


def item_type_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Predicted item type of every product, learned from the labelled products' names and units."""
    return learning.item_type_imputation(scan_tables(spark, root, ["products"])["products"])


def stock_quantity_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Stock lines whose quantity is far from the product's other lines, or negative."""
    return reports.stock_quantity_outliers(scan_tables(spark, root, ["inventory_lines", "products", "locations"]))


def vendor_cost_spread(spark: SparkSession, root: str) -> DataFrame:
    """Products whose vendors' costs differ by a factor of two or more."""
    return reports.vendor_cost_spread(scan_tables(spark, root, ["vendor_items", "products"]))


def open_orders_for_inactive_products(spark: SparkSession, root: str) -> DataFrame:
    """Open order lines per missing or inactive product, with order dates, largest first."""
    tables = scan_tables(
        spark, root, ["products", "purchase_orders", "purchase_order_lines", "sales_orders", "sales_order_lines"]
    )
    return reports.open_orders_for_inactive_products(tables, OPTIONS)
