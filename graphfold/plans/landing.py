"""Jobs and reports over a landing folder.

Each function takes a SparkSession and a folder holding the landed tables as
Parquet (ld_documents, nt_lines, csv_lines, manifest_log, price_quotes,
fund_register, prefix_map) and returns a DataFrame.  They read whole tables;
Spark prunes columns and pushes filters into the scans.  Functions that write
(jobs and exports) write below a fresh folder inside the session's
checkpoint folder, which on a cluster is shared storage.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphfold import vocab
from graphfold.operators import build, compact, exposure, holdings, match, profile, reports, traverse, valuation
from graphfold.plans import exports, holdings_job, manifest
from graphfold.session import scratch_path, write_and_read
from graphfold.sources import csv_text, jsonld, ntriples
from graphfold.plans.loads import load_csv_batches, store_triples
from graphfold.sources.tables import ensure_database, table_append


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


# Tables already derived and stored in this application, by name and state of the landed table.
_STORED: dict[tuple, str] = {}


def _state(spark: SparkSession, path: str) -> tuple:
    """Size, number of files and modification time of a landed table."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    size = fs.getContentSummary(hpath)
    return path, size.getLength(), size.getFileCount(), fs.getFileStatus(hpath).getModificationTime()


def stored(spark: SparkSession, folder: str, table: str, name: str, build, sort_by: list[str] | None = None) -> DataFrame:
    """What build() derives from a landed table, written once as Parquet and reused.

    Many reports read the same graph or the same valuations, some of them in
    several branches, so these are computed once per application and stored
    below the checkpoint folder.  A change to the landed table computes them
    again.
    """
    key = (spark.sparkContext.applicationId, name, _state(spark, f"{folder.rstrip('/')}/{table}.parquet"))
    if key in _STORED:
        try:
            return spark.read.parquet(_STORED[key])
        except AnalysisException:  # the stored files are gone
            del _STORED[key]
    target = scratch_path(spark, name)
    result = write_and_read(build(), target, sort_by)
    _STORED[key] = target
    return result


def stored_graph(spark: SparkSession, folder: str, table: str, scan) -> DataFrame:
    """The distinct triples of a landed table, sorted by predicate so that filters on p skip row groups."""
    return stored(spark, folder, table, f"{table}_graph", lambda: scan(read(spark, folder, table)), ["p", "batch", "s"])


def ld_graph(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON-LD graph: distinct triples of every batch of ld_documents."""
    return stored_graph(spark, folder, "ld_documents", jsonld.jsonld_scan)


def nt_graph(spark: SparkSession, folder: str) -> DataFrame:
    """The N-Triples graph: distinct triples of every batch file of nt_lines."""
    return stored_graph(spark, folder, "nt_lines", ntriples.ntriples_scan)


# Readers -----------------------------------------------------------------

def jsonld_scan(spark, folder):
    """Distinct triples of every JSON-LD batch; unreadable or unsupported documents give none.

    Served from the stored graph, so later reports reuse this parse.
    """
    return ld_graph(spark, folder)


def ntriples_scan(spark, folder):
    """Distinct triples of every N-Triples batch file, served from the stored graph."""
    return nt_graph(spark, folder)


def ntriples_malformed(spark, folder):
    """Per batch file, the lines that are neither statements, empty lines nor comments."""
    return ntriples.malformed_counts(read(spark, folder, "nt_lines"))


def csv_scan(spark, folder):
    """Typed (name, place, age) rows of every CSV extract, columns matched by header name."""
    return csv_text.csv_scan(read(spark, folder, "csv_lines"))


def csv_bad_rows(spark, folder):
    """CSV lines that cannot become typed rows, with the reason (field count or age)."""
    return csv_text.csv_bad_rows(read(spark, folder, "csv_lines"))


def csv_header_drift(spark, folder):
    """Each extract's header against the expected name, place, age columns."""
    return csv_text.csv_header_drift(read(spark, folder, "csv_lines"))


def csv_schema_infer(spark, folder):
    """Each extract's columns and the narrowest type that all their values fit."""
    return csv_text.csv_schema_infer(read(spark, folder, "csv_lines"))


def iri_expand(spark, folder):
    """Every property key and node type used in each document, with its expansion."""
    return jsonld.document_terms(read(spark, folder, "ld_documents")).select("doc_id", "term", "iri")


def unknown_prefixes(spark, folder):
    """Names in documents whose prefix the document's own context does not bind."""
    terms = jsonld.document_terms(read(spark, folder, "ld_documents"))
    rest = F.expr("substring(term, length(prefix) + 2)")
    return terms.filter(
        F.col("prefix").isNotNull() & ~F.col("bound") & (F.col("prefix") != "_") & ~rest.startswith("//")
    ).select("doc_id", "batch", "term", "prefix")


def blank_node_scoping(spark, folder):
    """Blank labels of each readable document and the document-scoped label they become."""
    return jsonld.blank_labels(read(spark, folder, "ld_documents"))


# Matching and traversal ----------------------------------------------------

def triple_match(spark, folder):
    """Triples matching a pattern: here every tag triple."""
    return match.triple_match(ld_graph(spark, folder), p=vocab.HAS_TAG)


def nodes_of_type(spark, folder):
    """Nodes typed exactly FundPortfolio in each batch."""
    return match.nodes_of_type(ld_graph(spark, folder), vocab.FUND_PORTFOLIO)


def follow_edge(spark, folder):
    """Constituent edges leaving each portfolio."""
    g = ld_graph(spark, folder)
    return match.follow_edge(g, match.nodes_of_type(g, vocab.FUND_PORTFOLIO), vocab.HAS_CONSTITUENT)


def _targets(g):
    edges = match.follow_edge(g, holdings.portfolios(g), vocab.HAS_CONSTITUENT)
    return edges.select("batch", F.col("target").alias("node")).distinct()


def describe_nodes(spark, folder):
    """Every triple describing a portfolio's constituents."""
    g = ld_graph(spark, folder)
    return match.describe_nodes(g, _targets(g))


def required_property(spark, folder):
    """Each portfolio with constituents and its smallest literal tag (null marks a failing batch)."""
    g = ld_graph(spark, folder)
    holders = holdings.constituent_edges(g).select("batch", "node").distinct()
    return match.required_property(g, holders, vocab.HAS_TAG)


def optional_property(spark, folder):
    """Each constituent's valuation change, smallest and all, or nulls."""
    g = ld_graph(spark, folder)
    return match.optional_property(g, _targets(g), vocab.HAS_POSITION_VALUATION_CHANGE)


def triple_union(spark, folder):
    """One graph from N-Triples files, price quotes and the fund register, each triple once."""
    return match.triple_union(
        nt_graph(spark, folder),
        build.price_triples(read(spark, folder, "price_quotes")),
        build.entity_triples(read(spark, folder, "fund_register")),
    )


def fund_of_funds_closure(spark, folder):
    """Every portfolio reachable from each portfolio through held portfolios, with the shortest chain."""
    return traverse.fund_of_funds_closure(ld_graph(spark, folder))


def look_through_positions(spark, folder):
    """Non-portfolio holdings of each portfolio, direct or through held funds."""
    return traverse.look_through_positions(ld_graph(spark, folder))


def portfolio_subgraph(spark, folder):
    """Every triple reachable from each portfolio by following links."""
    return traverse.portfolio_subgraph(ld_graph(spark, folder))


def graph_components(spark, folder):
    """Connected components of each N-Triples batch graph."""
    return traverse.graph_components(nt_graph(spark, folder))


# Holdings tables -------------------------------------------------------------

def portfolio_positions(spark, folder):
    """The positions table: one nested row per portfolio and constituent."""
    return holdings.portfolio_positions(ld_graph(spark, folder))


def nested_select(spark, folder):
    """Batch, portfolio id and position id projected from the positions table."""
    return holdings.nested_select(portfolio_positions(spark, folder))


def nest_entities(spark, folder):
    """Every typed node as a nested (id, type, label) entity."""
    return holdings.nest_entities(ld_graph(spark, folder))


def held_positions(spark, folder):
    """Positions with each held valuation: NAV time, shares, method and prices."""
    return holdings.held_positions(ld_graph(spark, folder))


def position_valuations_flat(spark, folder):
    """One row per price of each held valuation, stored once for all reports on values."""
    return stored(spark, folder, "ld_documents", "valuations",
                  lambda: holdings.position_valuations_flat(held_positions(spark, folder)))


def latest_position_valuation(spark, folder):
    """Each position's valuation with the latest NAV time across batches."""
    return holdings.latest_position_valuation(position_valuations_flat(spark, folder))


def position_assets(spark, folder):
    """The instrument each position owns, with names, issuer, country, identifiers, classes and ratings."""
    g = ld_graph(spark, folder)
    return stored(spark, folder, "ld_documents", "position_assets",
                  lambda: holdings.position_assets(g, holdings.portfolio_positions(g)))


def cost_valuations(spark, folder):
    """Each position's cost valuation with its acquisition prices."""
    g = ld_graph(spark, folder)
    return holdings.cost_valuations(g, holdings.portfolio_positions(g))


def valuation_changes_flat(spark, folder):
    """Each position's valuation changes: NAV time, share change and base-currency change."""
    g = ld_graph(spark, folder)
    return holdings.valuation_changes(g, holdings.portfolio_positions(g))


def instrument_closing_prices(spark, folder):
    """Each instrument's closing-price series over all documents."""
    return holdings.instrument_closing_prices(ld_graph(spark, folder))


def positions_in_many_portfolios(spark, folder):
    """Positions held by two or more portfolios of the same batch."""
    return holdings.positions_in_many_portfolios(portfolio_positions(spark, folder))


def portfolio_position_counts(spark, folder):
    """Positions per portfolio and batch, with how many are described."""
    return holdings.portfolio_position_counts(ld_graph(spark, folder))


def portfolio_market_value(spark, folder):
    """Each portfolio's market value per NAV date, price kind and currency."""
    return exposure.portfolio_market_value(position_valuations_flat(spark, folder))


def issuer_exposure(spark, folder):
    """Latest base-currency market value of positions by issuer."""
    return exposure.issuer_exposure(latest_position_valuation(spark, folder), position_assets(spark, folder))


def country_exposure(spark, folder):
    """Latest base-currency market value by portfolio and country of risk, with shares."""
    return exposure.country_exposure(latest_position_valuation(spark, folder), position_assets(spark, folder))


def valuation_price_check(spark, folder):
    """Each position's stated market value against its shares at the instrument's closing price."""
    return valuation.valuation_price_check(
        position_valuations_flat(spark, folder), position_assets(spark, folder), instrument_closing_prices(spark, folder))


def unrealised_gains(spark, folder):
    """Each position's latest market value less its cost."""
    return valuation.unrealised_gains(latest_position_valuation(spark, folder), cost_valuations(spark, folder))


def portfolio_top_holdings(spark, folder):
    """Each portfolio's ten largest holdings with their share of the portfolio."""
    return valuation.portfolio_top_holdings(latest_position_valuation(spark, folder), position_assets(spark, folder))


def _held_shares(spark, folder):
    return valuation.held_shares(latest_position_valuation(spark, folder), position_assets(spark, folder))


def portfolio_value_history(spark, folder):
    """Today's holdings of every portfolio at each past day's closing prices."""
    return valuation.portfolio_value_history(_held_shares(spark, folder), read(spark, folder, "price_quotes"))


def late_delivery_restatement(spark, folder):
    """Portfolio values that change once documents that landed late are counted."""
    docs = read(spark, folder, "ld_documents")
    late = reports.late_documents(docs).select("doc_id").distinct()
    in_time = jsonld.jsonld_scan(docs.join(late, "doc_id", "left_anti"))
    reported = exposure.portfolio_market_value(holdings.position_valuations_flat(holdings.held_positions(write_and_read(in_time, scratch_path(spark, "in_time")))))
    return valuation.restatement(reported, portfolio_market_value(spark, folder))


def instrument_master(spark, folder):
    """One record per instrument: the latest stated value of each attribute, and those in dispute."""
    return holdings.instrument_master(ld_graph(spark, folder), read(spark, folder, "ld_documents"))


def currency_exposure(spark, folder):
    """Latest local-currency market value by portfolio and currency."""
    flat = position_valuations_flat(spark, folder)
    return exposure.currency_exposure(flat, holdings.latest_position_valuation(flat))


def implied_fx_rates(spark, folder):
    """Exchange rates implied by local and base market values, per NAV date and currency pair."""
    return exposure.implied_fx_rates(position_valuations_flat(spark, folder))


def approx_market_value_quantiles(spark, folder):
    """Median, 90th and 99th percentile of latest base values per portfolio."""
    return exposure.market_value_quantiles(latest_position_valuation(spark, folder))


def approx_distinct_instruments(spark, folder):
    """Distinct instruments each portfolio holds over all batches."""
    g = ld_graph(spark, folder)
    positions = holdings.portfolio_positions(g)
    return exposure.distinct_instruments(position_assets(spark, folder), positions)


# Profiles and checks ---------------------------------------------------------

def approx_subjects_per_predicate(spark, folder):
    """Distinct subjects and objects per predicate over all N-Triples batches."""
    return profile.subjects_objects_per_predicate(nt_graph(spark, folder))


def triple_sample(spark, folder):
    """A reproducible one-percent sample of the N-Triples graph, per triple content."""
    return profile.triple_sample(nt_graph(spark, folder), 0.01, seed=42)


def iri_compact(spark, folder):
    """Every IRI of the N-Triples graph shortened with the longest bound namespace."""
    return compact.iri_compact(compact.graph_iris(nt_graph(spark, folder)), read(spark, folder, "prefix_map"))


def literal_values(spark, folder):
    """Every literal of the JSON-LD graph with its native value by datatype."""
    return profile.literal_values(ld_graph(spark, folder))


def malformed_literals(spark, folder):
    """Decimal and date-time literals whose text does not parse."""
    return profile.malformed_literals(ld_graph(spark, folder))


def dangling_links(spark, folder):
    """Links to nodes the batch never describes."""
    return profile.dangling_links(ld_graph(spark, folder))


def untagged_portfolios(spark, folder):
    """Portfolios without a literal tag, and whether they fail their batch."""
    return profile.untagged_portfolios(ld_graph(spark, folder))


def multi_typed_nodes(spark, folder):
    """Nodes with more than one type."""
    return profile.multi_typed_nodes(ld_graph(spark, folder))


def inverse_link_mismatch(spark, folder):
    """Constituent and valuation links whose stated inverse is missing, either way."""
    return profile.inverse_link_mismatch(ld_graph(spark, folder))


def predicate_profile(spark, folder):
    """Per N-Triples batch and predicate: triples, subjects and object kinds."""
    return profile.predicate_profile(nt_graph(spark, folder))


def class_instance_counts(spark, folder):
    """Typed nodes per class and N-Triples batch."""
    return profile.class_instance_counts(nt_graph(spark, folder))


def literal_datatype_profile(spark, folder):
    """Literals per predicate, datatype and language, with how many fail to parse."""
    return profile.literal_datatype_profile(nt_graph(spark, folder))


def graph_triple_duplicates(spark, folder):
    """Statements stated on two or more lines of one N-Triples file."""
    return ntriples.statement_copies(read(spark, folder, "nt_lines"))


def graph_diff(spark, folder):
    """Triples added and removed between a feed's N-Triples day and its previous day."""
    return profile.graph_diff(nt_graph(spark, folder))


def graph_schema_summary(spark, folder):
    """Which classes link to which classes and datatypes in the N-Triples graphs, and how often."""
    return profile.graph_schema_summary(nt_graph(spark, folder))


def batch_profile(spark, folder):
    """Per JSON-LD batch: documents, bytes, rejected documents, triples, portfolios, positions, arrivals."""
    return reports.batch_profile(read(spark, folder, "ld_documents"), ld_graph(spark, folder))


def late_document_report(spark, folder):
    """Documents that landed more than three days after their business date."""
    return reports.late_documents(read(spark, folder, "ld_documents"))


def register_graph_reconcile(spark, folder):
    """Fund-register portfolios against the portfolios found in the landed graphs."""
    return reports.register_reconcile(read(spark, folder, "fund_register"), ld_graph(spark, folder))


def price_latest_version(spark, folder):
    """The latest version of each price point in the quotes."""
    return reports.price_latest_version(read(spark, folder, "price_quotes"))


# Builders --------------------------------------------------------------------

# Audit values of a load: fixed per run and given by the caller.
AUDIT_LOADTIME = datetime(2026, 12, 31, 12, 0, 0, tzinfo=timezone.utc)
AUDIT_PARAMS = "{}"
AUDIT_ARGS = "--batches all"
AUDIT_LIBS = "graphfold"


def audit_columns(spark, folder):
    """The fund register stamped with one run's load time, parameters, arguments and library flags."""
    return build.audit_columns(read(spark, folder, "fund_register"), AUDIT_LOADTIME, AUDIT_PARAMS, AUDIT_ARGS, AUDIT_LIBS)


def entity_triples(spark, folder):
    """The fund register as type and tag triples."""
    return build.entity_triples(read(spark, folder, "fund_register"))


def price_triples(spark, folder):
    """Price quotes as price-node triples."""
    return build.price_triples(read(spark, folder, "price_quotes"))


# Manifest ------------------------------------------------------------------------

def manifest_completed(spark, folder):
    """The manifest's complete rows."""
    return manifest.completed(read(spark, folder, "manifest_log"))


def manifest_time_normalize(spark, folder):
    """The manifest with its text times read as UTC instants."""
    return manifest.state_time(read(spark, folder, "manifest_log"))


def manifest_run_status(spark, folder):
    """Per run: batch, start, completion, outcome and duration."""
    return manifest.run_status(read(spark, folder, "manifest_log"))


def manifest_latest_state(spark, folder):
    """Each batch's latest manifest state."""
    return manifest.latest_state(read(spark, folder, "manifest_log"))


def repeated_batch_loads(spark, folder):
    """Batches completed by two or more runs, whose positions are doubled."""
    return manifest.repeated_loads(read(spark, folder, "manifest_log"))


def manifest_insert_new(spark, folder):
    """New initiated rows for landed batches the manifest does not hold yet (nothing written)."""
    new = manifest.state_rows(read(spark, folder, "ld_documents"), new_run_id(), manifest.INITIATED, now())
    return manifest.insert_new(new, read(spark, folder, "manifest_log"))


def job_failures(spark, folder):
    """Per batch, every failing check of the holdings job: missing, unreadable, unsupported, missing tag."""
    docs = read(spark, folder, "ld_documents")
    batches = docs.select("batch").unionByName(read(spark, folder, "manifest_log").select("batch")).distinct()
    return holdings_job.document_failures(docs, batches)


# Jobs that write -------------------------------------------------------------------

def new_run_id() -> str:
    return str(uuid.uuid4())


def now() -> datetime:
    return datetime.now(timezone.utc)


def run_ids(batches: DataFrame, run: str) -> DataFrame:
    """One run id per batch: the call's id joined with a hash of the batch name.

    Derived from data, so a retried task computes the same ids.
    """
    return batches.select("batch").distinct().withColumn(
        "run_id", F.concat(F.lit(run + "-"), F.substring(F.sha2("batch", 256), 1, 12)))


def scratch_database(spark: SparkSession, name: str) -> str:
    """A fresh database for one call, stored below the checkpoint folder."""
    db = f"{name}_{uuid.uuid4().hex[:12]}"
    ensure_database(spark, db, scratch_path(spark, name))
    return db


def job_tables(spark: SparkSession, name: str, fmt: str = "parquet") -> holdings_job.JobTables:
    """Fresh catalog tables for one job call."""
    db = scratch_database(spark, name)
    return holdings_job.JobTables(
        positions=f"{db}.positions", manifest=f"{db}.manifest", failures=f"{db}.failures",
        line_counts=f"{db}.line_counts", fmt=fmt,
    )


def holdings_graph_job(spark, folder):
    """Runs the holdings job over every batch into fresh tables; returns the positions appended."""
    docs = read(spark, folder, "ld_documents")
    batches = docs.select("batch").unionByName(read(spark, folder, "manifest_log").select("batch"))
    tables = job_tables(spark, "holdings_job")
    return holdings_job.run_holdings_job(docs, run_ids(batches, new_run_id()), tables)


def holdings_graph_job_ntriples(spark, folder):
    """Runs the holdings job over every N-Triples batch file; returns the positions appended."""
    lines = read(spark, folder, "nt_lines")
    tables = job_tables(spark, "holdings_job_nt")
    return holdings_job.run_holdings_job_ntriples(lines, run_ids(lines, new_run_id()), tables)


def manifest_append(spark, folder):
    """Appends an initiated row per landed batch to a fresh manifest table; returns the rows."""
    db = scratch_database(spark, "manifest")
    rows = manifest.state_rows(read(spark, folder, "ld_documents"), new_run_id(), manifest.INITIATED, now())
    table_append(rows, f"{db}.manifest")
    return rows


def csv_batch_load(spark, folder):
    """Loads the CSV extracts with audit columns and a quarantine; returns the rows appended."""
    db = scratch_database(spark, "csv_load")
    return load_csv_batches(read(spark, folder, "csv_lines"), f"{db}.batch_rows", f"{db}.quarantine",
                            now(), AUDIT_PARAMS, AUDIT_ARGS, AUDIT_LIBS)


def price_graph_build(spark, folder):
    """Stores the price triples twice into a triple table; each triple stays once."""
    path = scratch_path(spark, "price_graph")
    triples = build.price_triples(read(spark, folder, "price_quotes"))
    store_triples(triples, path)
    return store_triples(triples, path)


def fund_register_graph_build(spark, folder):
    """Stores the register triples twice into a triple table; each triple stays once."""
    path = scratch_path(spark, "register_graph")
    triples = build.entity_triples(read(spark, folder, "fund_register"))
    store_triples(triples, path)
    return store_triples(triples, path)


def jsonld_export(spark, folder):
    """Each N-Triples batch as one JSON-LD document."""
    return exports.jsonld_export(nt_graph(spark, folder), read(spark, folder, "prefix_map"))


def turtle_export(spark, folder):
    """Each JSON-LD triple as an absolute-IRI statement line."""
    return exports.turtle_export(ld_graph(spark, folder))


def graph_export_jsonld_job(spark, folder):
    """Writes one JSON-LD file per N-Triples batch; returns the files' text."""
    return exports.write_jsonld_export(nt_graph(spark, folder), read(spark, folder, "prefix_map"),
                                       scratch_path(spark, "jsonld_export"))


def graph_export_ntriples_job(spark, folder):
    """Writes the JSON-LD graph as N-Triples files per batch; returns the lines read back."""
    lines = exports.turtle_export(ld_graph(spark, folder))
    return exports.write_ntriples_files(lines, scratch_path(spark, "ntriples_export"))


# Streams -------------------------------------------------------------------------

#: Files that one micro-batch reads at most.
FILES_PER_BATCH = 1000


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A landed table read as a file stream, be it one Parquet file or a folder of part files.

    The name stands as a pattern, for a plain path to a stream must be a folder.
    """
    schema = read(spark, folder, name).schema
    return (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH)
        .parquet(f"{folder}/{name}.parque[t]")
    )


def jsonld_stream_ingest(spark, folder):
    """Streams the landed documents into a triple table kept free of repeats."""
    from graphfold.streaming import ingest
    base = scratch_path(spark, "jsonld_stream")
    return ingest.jsonld_stream_ingest(
        stream_table(spark, folder, "ld_documents"), f"{base}/triples", f"{base}/rejects", f"{base}/checkpoint")


def nt_stream_ingest(spark, folder):
    """Streams N-Triples lines into a triple table and malformed-line counts."""
    from graphfold.streaming import ingest
    base = scratch_path(spark, "nt_stream")
    return ingest.nt_stream_ingest(
        stream_table(spark, folder, "nt_lines"), f"{base}/triples", f"{base}/counts", f"{base}/checkpoint")


def positions_stream(spark, folder):
    """Streams documents and manifest rows; completed batches hold the positions of all their documents so far."""
    from graphfold.streaming import ingest
    base = scratch_path(spark, "positions_stream")
    return ingest.positions_stream(
        stream_table(spark, folder, "ld_documents"), stream_table(spark, folder, "manifest_log"), base, f"{base}/checkpoint")


def live_position_values(spark, folder):
    """Streams price quotes into a table of position values at each instrument's latest closing quote."""
    from graphfold.streaming.values import live_position_values as follow
    base = scratch_path(spark, "live_values")
    return follow(stream_table(spark, folder, "price_quotes"), _held_shares(spark, folder), f"{base}/values", f"{base}/checkpoint")


def manifest_stream_status(spark, folder):
    """Streams manifest rows into a latest-state-per-batch table."""
    from graphfold.streaming import ingest
    base = scratch_path(spark, "manifest_stream")
    return ingest.manifest_stream_status(stream_table(spark, folder, "manifest_log"), f"{base}/state", f"{base}/checkpoint")


def document_arrival_windows(spark, folder):
    """Documents per business day that were on time under a two-day lateness bound."""
    from graphfold.streaming.arrivals import arrival_counts
    return arrival_counts(read(spark, folder, "ld_documents"))


def valuation_coverage(spark, folder):
    """Per batch, positions with a valuation, a priced valuation and a described asset."""
    g = ld_graph(spark, folder)
    return holdings.valuation_coverage(g, holdings.portfolio_positions(g))


def position_valuation_history(spark, folder):
    """Each position's valuations in NAV-time order with changes from the previous one."""
    return holdings.position_valuation_history(position_valuations_flat(spark, folder))


def batch_changes(spark, folder):
    """Positions added, removed or revalued between a feed's consecutive business days."""
    g = ld_graph(spark, folder)
    return holdings.batch_changes(holdings.portfolio_positions(g), position_valuations_flat(spark, folder), read(spark, folder, "ld_documents"))
