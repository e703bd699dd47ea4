"""Runnable jobs: each takes a Spark session and a data folder and returns a DataFrame.

A data folder holds one Parquet file per input table: ``asset_listing``,
``nwb_sessions`` (decoded session documents), the four stored tables of an
earlier load (``loaded_subjects``, ``loaded_sessions``, ``loaded_neurons``,
``loaded_trials``) and ``stimulus_catalog``.  Jobs that write (the load, the
graph, exports, streams) write under a new folder in the session's
checkpoint folder and never touch the data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikeweave.functions import element_count
from spikeweave.operators import guard as guard_ops
from spikeweave.operators import ids as id_ops
from spikeweave.operators import units as unit_ops
from spikeweave.operators.integrity import integrity_check as integrity_rules
from spikeweave.operators.validation import session_validation as validation_rules
from spikeweave.plans import graph as g
from spikeweave.plans import relational as rel
from spikeweave.plans import approx as ap
from spikeweave.plans import clustering as km
from spikeweave.plans import coding, memory
from spikeweave.plans import spikes as sp
from spikeweave.plans import stimuli as stim
from spikeweave.plans import regions, sync
from spikeweave.plans.ingest import StopAfterWrite, run_load, table_fingerprint
from spikeweave.schemas import STIMULUS_CATALOG
from spikeweave.session import new_run_dir
from spikeweave.sources import archive
from spikeweave.sources.store import Store
from spikeweave.streaming import jobs as streams


def stored(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four stored tables of the earlier load in ``folder``, with declared schemas."""
    return Store.of_folder(folder).tables(spark)


def listing(spark: SparkSession, folder: str) -> DataFrame:
    return archive.read_listing(spark, f"{folder.rstrip('/')}/asset_listing.parquet")


def decoded(spark: SparkSession, folder: str) -> DataFrame:
    return archive.read_decoded(spark, f"{folder.rstrip('/')}/nwb_sessions.parquet")


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(STIMULUS_CATALOG).parquet(f"{folder.rstrip('/')}/stimulus_catalog.parquet")


def _scanned_and_guard(spark: SparkSession, folder: str):
    t = stored(spark, folder)
    pending = archive.pending_assets(archive.discover_assets(listing(spark, folder)), t["sessions"])
    scanned = archive.scan_sessions(decoded(spark, folder), pending)
    decision = guard_ops.session_guard(scanned, t["sessions"], t["neurons"])
    return t, scanned, decision


# ---- sources and the load -------------------------------------------------

def asset_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Listed recording files: distinct paths ending in '.nwb'."""
    return archive.discover_assets(listing(spark, folder))


def pending_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Recording files not yet recorded in the stored sessions table."""
    return archive.pending_assets(archive.discover_assets(listing(spark, folder)),
                                  stored(spark, folder)["sessions"])


def session_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded documents of pending recording files, as a flat view with unit and trial counts."""
    _, scanned, _ = _scanned_and_guard(spark, folder)
    return scanned.select(
        "path", "identifier", "session_start_time", "institution",
        F.col("subject.subject_id").alias("subject_id"),
        F.coalesce(element_count("units", "SNR"), F.lit(0)).cast("int").alias("n_units"),
        F.coalesce(element_count("trials", "id"), F.lit(0)).cast("int").alias("n_trials"))


def session_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Accept/skip decision for every pending decoded file."""
    return _scanned_and_guard(spark, folder)[2]


def subjects_insert(spark: SparkSession, folder: str) -> DataFrame:
    """New subject rows from accepted files."""
    t, scanned, decision = _scanned_and_guard(spark, folder)
    return guard_ops.subjects_insert(guard_ops.accepted_documents(scanned, decision), t["subjects"])


def sessions_insert(spark: SparkSession, folder: str) -> DataFrame:
    """New session rows from accepted files."""
    t, scanned, decision = _scanned_and_guard(spark, folder)
    return guard_ops.sessions_insert(guard_ops.accepted_documents(scanned, decision), t["sessions"])


def neuron_id_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Stored unit-to-neuron ids of sessions whose files were skipped."""
    t, _, decision = _scanned_and_guard(spark, folder)
    return guard_ops.neuron_id_lookup(decision, t["neurons"])


def units_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """One row per unit of every decoded file."""
    return unit_ops.units_flatten(decoded(spark, folder))


def unit_region(spark: SparkSession, folder: str) -> DataFrame:
    """Each unit's region: its first electrode's location."""
    return unit_ops.unit_region(decoded(spark, folder))


def firing_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Spike count and mean firing rate of every decoded unit."""
    return unit_ops.unit_firing_rate(decoded(spark, folder))


def quality_nan_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Unit quality metrics with NaN as NULL."""
    return unit_ops.quality_nan_to_null(decoded(spark, folder))


def trials_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """One row per trial of every decoded file."""
    return unit_ops.trials_flatten(decoded(spark, folder))


def surrogate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Neuron and trial ids for the accepted batch, continuing from the stored maxima."""
    t, scanned, decision = _scanned_and_guard(spark, folder)
    accepted = guard_ops.accepted_documents(scanned, decision.checkpoint(eager=True))
    units = unit_ops.unit_keys(accepted)
    kept = id_ops.new_trials(unit_ops.trial_keys(accepted), t["trials"])
    return id_ops.surrogate_ids(units, kept, id_ops.stored_max(t["neurons"], "neuron_id"),
                                id_ops.stored_max(t["trials"], "trial_id"))


def session_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine report over all decoded files."""
    return validation_rules(decoded(spark, folder))


def integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Primary- and foreign-key violations in the stored tables."""
    t = stored(spark, folder)
    return integrity_rules(t["subjects"], t["sessions"], t["neurons"], t["trials"])


def _load(spark: SparkSession, folder: str, label: str, counts: dict | None = None):
    root = new_run_dir(spark, label)
    store = Store.of_folder(folder, root=f"{root}/store")
    batch = run_load(spark, listing(spark, folder), decoded(spark, folder), store,
                     quarantine_path=f"{root}/quarantine", counts=counts)
    return root, store, batch


def incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run one incremental load into a new store and return its per-file report."""
    return _load(spark, folder, "ingest")[2].report


def table_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the accepted batch; one row per table with the rows appended."""
    counts: dict[str, int] = {}
    _load(spark, folder, "append", counts)
    rows = [(name, int(n)) for name, n in counts.items()]
    return spark.createDataFrame(rows, "table_name string, n_appended bigint")


def ingest_restart(spark: SparkSession, folder: str, stop_after: str = "trials") -> DataFrame:
    """Stop a load after one table write, run it again, and fingerprint the stored tables."""
    root = new_run_dir(spark, "restart")
    store = Store.of_folder(folder, root=f"{root}/store")
    try:
        run_load(spark, listing(spark, folder), decoded(spark, folder), store, stop_after=stop_after)
    except StopAfterWrite:
        pass
    run_load(spark, listing(spark, folder), decoded(spark, folder), store)
    return table_fingerprint(store, spark)


def archive_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Withdraw sessions whose file is gone or has changed, load what is new, and report every session."""
    store = Store.of_folder(folder, root=f"{new_run_dir(spark, 'sync')}/store")
    return sync.sync_archive(spark, listing(spark, folder), decoded(spark, folder), store)


def table_init(spark: SparkSession, folder: str) -> DataFrame:
    """Reset the four stored tables and describe them as they are then."""
    store = Store.of_folder(folder, root=f"{new_run_dir(spark, 'init')}/store")
    store.reset(spark)
    return sync.table_columns(spark, store)


# ---- relational reports ---------------------------------------------------

def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = stored(spark, folder)
    return rel.session_summary(t["sessions"], t["subjects"], t["neurons"], t["trials"])


def region_firing_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rel.region_firing_summary(stored(spark, folder)["neurons"])


def region_ranked_neurons(spark: SparkSession, folder: str) -> DataFrame:
    return rel.region_ranked_neurons(stored(spark, folder)["neurons"], top_n=5)


def region_spike_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return rel.region_spike_distribution(stored(spark, folder)["neurons"])


def region_session_zscores(spark: SparkSession, folder: str) -> DataFrame:
    return rel.region_session_zscores(stored(spark, folder)["neurons"])


def subject_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = stored(spark, folder)
    return rel.subject_summary(t["subjects"], t["sessions"], t["neurons"])


def subject_session_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return rel.subject_session_timeline(stored(spark, folder)["sessions"])


def monthly_recording_volume(spark: SparkSession, folder: str) -> DataFrame:
    t = stored(spark, folder)
    return rel.monthly_recording_volume(t["sessions"], t["neurons"], t["trials"])


def region_co_recording_pairs(spark: SparkSession, folder: str) -> DataFrame:
    t = stored(spark, folder)
    return rel.region_co_recording_pairs(t["sessions"], t["neurons"])


def duplicate_session_files(spark: SparkSession, folder: str) -> DataFrame:
    return rel.duplicate_session_files(decoded(spark, folder))


def neuron_neighbourhood(spark: SparkSession, folder: str) -> DataFrame:
    t = stored(spark, folder)
    return rel.neuron_neighbourhood(t["sessions"], t["neurons"], t["trials"])


def trial_behaviour_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rel.trial_behaviour_summary(stored(spark, folder)["trials"])


def unit_quality_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return rel.unit_quality_by_region(stored(spark, folder)["neurons"])


def region_session_firing_stats(spark: SparkSession, folder: str) -> DataFrame:
    return rel.region_session_firing_stats(stored(spark, folder)["neurons"])


def firing_rate_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return rel.firing_rate_histogram(stored(spark, folder)["neurons"])


# ---- graph ----------------------------------------------------------------

def _graph(spark: SparkSession, folder: str) -> g.Graph:
    t = stored(spark, folder)
    return g.build_graph(t["sessions"], t["neurons"])


def graph_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write the graph's seven tables to a new folder and report every node."""
    path = f"{new_run_dir(spark, 'graph')}/graph"
    g.write_graph(_graph(spark, folder), path)
    return g.node_report(g.read_graph(spark, path))


def graph_subject_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return _graph(spark, folder)["subject_nodes"]


def graph_session_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return _graph(spark, folder)["session_nodes"]


def graph_region_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return _graph(spark, folder)["region_nodes"]


def graph_neuron_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return _graph(spark, folder)["neuron_nodes"]


def graph_has_session_edges(spark: SparkSession, folder: str) -> DataFrame:
    return _graph(spark, folder)["has_session"]


def graph_has_neuron_edges(spark: SparkSession, folder: str) -> DataFrame:
    return _graph(spark, folder)["has_neuron"]


def graph_located_in_edges(spark: SparkSession, folder: str) -> DataFrame:
    return _graph(spark, folder)["located_in"]


def _stored_graph(spark: SparkSession, folder: str, root: str) -> g.GraphStore:
    """A graph store whose first version is the graph of the earlier load's tables."""
    graphs = g.GraphStore(f"{root}/graph")
    graphs.write(spark, _graph(spark, folder))
    return graphs


def _load_and_update(spark: SparkSession, files: DataFrame, documents: DataFrame, store: Store, graphs: g.GraphStore,
                     quarantine_path: str | None = None) -> DataFrame:
    """Run one load and bring its sessions up to date in the last stored graph; returns the load's report."""
    batch = run_load(spark, files, documents, store, quarantine_path=quarantine_path)
    touched = batch.report.where(F.col("status").isin("loaded", "skipped"))
    graphs.replace_sessions(spark, store.tables(spark), touched)
    return batch.report


def graph_detach_session(spark: SparkSession, folder: str) -> DataFrame:
    """Detach every decoded file's session from the stored graph; report remaining nodes."""
    ids = decoded(spark, folder).select(F.col("identifier").alias("session_id"))
    path = f"{new_run_dir(spark, 'graph-detach')}/graph"
    g.write_graph(_graph(spark, folder), path)
    report = g.node_report(g.detach_sessions(g.read_graph(spark, path), ids))
    return report.select("label", "node_key", "out_degree", "in_degree")


def graph_replace_session(spark: SparkSession, folder: str) -> DataFrame:
    """Load a batch, then replace each loaded or skipped session's subgraph in the stored graph."""
    root = new_run_dir(spark, "graph-replace")
    graphs = _stored_graph(spark, folder, root)
    _load_and_update(spark, listing(spark, folder), decoded(spark, folder), Store.of_folder(folder, root=f"{root}/store"), graphs)
    return g.node_report(graphs.read(spark, graphs.latest(spark)))


def graph_across_loads(spark: SparkSession, folder: str, until: str = "2022-01-01 00:00:00Z") -> DataFrame:
    """Two loads, of the recordings before ``until`` and of the others, that update one lasting graph.

    Returns the last version's nodes, each with the first version that held it.
    """
    root = new_run_dir(spark, "graph-loads")
    graphs, store = _stored_graph(spark, folder, root), Store.of_folder(folder, root=f"{root}/store")
    documents, early = decoded(spark, folder), F.col("session_start_time") < F.lit(until).cast("timestamp")
    for part in (documents.where(early), documents.where(~F.coalesce(early, F.lit(False)))):
        _load_and_update(spark, listing(spark, folder), part, store, graphs)
    last = graphs.latest(spark)
    return g.node_report(graphs.read(spark, last)).join(graphs.first_seen(spark, last), ["label", "node_key"])


def graph_fewest_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Steps from the first subject to every node that can be reached, and the way there."""
    return g.fewest_hops(_graph(spark, folder), new_run_dir(spark, "hops"))


def region_name_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Give each region one name in the stored neurons, bring the stored graph in line, and report the spellings."""
    root = new_run_dir(spark, "regions")
    store, neurons = Store.of_folder(folder, root=f"{root}/store"), stored(spark, folder)["neurons"]
    names = regions.region_names(neurons).checkpoint()
    store.rewrite("neurons", regions.with_region_names(neurons, names))
    t = store.tables(spark)
    g.GraphStore(f"{root}/graph").write(spark, g.build_graph(t["sessions"], t["neurons"]))
    return names


def ingest_pipeline(spark: SparkSession, folder: str) -> DataFrame:
    """The whole pipeline: load a batch, write its quarantine report, replace the touched sessions'
    subgraphs in a new graph version, and return the per-file load report."""
    root = new_run_dir(spark, "pipeline")
    return _load_and_update(spark, listing(spark, folder), decoded(spark, folder), Store.of_folder(folder, root=f"{root}/store"),
                            _stored_graph(spark, folder, root), quarantine_path=f"{root}/quarantine")


def _graph_after_load_sql() -> str:
    """DuckDB statement of the graph over the stored tables after one load (earlier rows plus appended)."""
    from spikeweave.operators.guard import SESSIONS_INSERT_SQL
    from spikeweave.plans.ingest import _load_cte
    appended = f"""WITH {_load_cte()},
nb AS (SELECT nnew.id AS neuron_id, nnew.session_id, nnew.position::INTEGER AS unit_index,
              coalesce(x.u.electrodes[1].location, 'None') AS brain_region
       FROM nnew JOIN (SELECT path, unnest(units) AS u, generate_subscripts(units, 1) - 1 AS position
                       FROM a WHERE len(units) > 0) x ON x.path = nnew.path AND x.position = nnew.position),
si AS ({SESSIONS_INSERT_SQL}),
all_sessions AS (SELECT session_id, subject_id, session_date FROM loaded_sessions
                 UNION ALL SELECT session_id, subject_id, session_date FROM si),
all_neurons AS (SELECT neuron_id, session_id, unit_index, brain_region FROM loaded_neurons
                UNION ALL SELECT neuron_id, session_id, unit_index, brain_region FROM nb),"""
    graph_ctes = g.GRAPH_CTE.replace("loaded_sessions", "all_sessions").replace("loaded_neurons", "all_neurons")
    return appended + graph_ctes + g._NODE_REPORT.format(
        sn="sn", ssn="ssn", nn="nn", rn="rn", hs="hs", hn="hn", li="li")


GRAPH_REPLACE_SESSION_SQL = _graph_after_load_sql()


def graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    return g.graph_summary(_graph(spark, folder))


def brain_regions(spark: SparkSession, folder: str) -> DataFrame:
    return g.brain_regions(_graph(spark, folder))


def experiment_flow(spark: SparkSession, folder: str) -> DataFrame:
    return g.experiment_flow(_graph(spark, folder))


def neuron_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return g.neuron_clusters(_graph(spark, folder))


def multi_region_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return g.multi_region_sessions(_graph(spark, folder))


# ---- spike trains ---------------------------------------------------------

def stimulus_locked_spike_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = stored(spark, folder)
    return sp.stimulus_locked_spike_counts(t["neurons"], t["trials"])


def category_selectivity(spark: SparkSession, folder: str) -> DataFrame:
    t = stored(spark, folder)
    return sp.category_selectivity(t["neurons"], t["trials"])


def recognition_novelty_contrast(spark: SparkSession, folder: str) -> DataFrame:
    t = stored(spark, folder)
    return sp.recognition_novelty_contrast(t["neurons"], t["trials"])


def trial_spike_rates(spark: SparkSession, folder: str) -> DataFrame:
    t = stored(spark, folder)
    return sp.trial_spike_rates(t["neurons"], t["trials"])


def peri_stimulus_histogram(spark: SparkSession, folder: str) -> DataFrame:
    t = stored(spark, folder)
    return sp.peri_stimulus_histogram(t["neurons"], t["trials"])


def interspike_interval_quality(spark: SparkSession, folder: str) -> DataFrame:
    return sp.interspike_interval_quality(stored(spark, folder)["neurons"])


def spike_count_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return sp.spike_count_timeline(stored(spark, folder)["neurons"])


def pairwise_spike_synchrony(spark: SparkSession, folder: str) -> DataFrame:
    return sp.pairwise_spike_synchrony(stored(spark, folder)["neurons"])


def spike_long_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write every stored spike as one row to a new table and return that table."""
    path = f"{new_run_dir(spark, 'spikes')}/spikes"
    return sp.spike_long_export(stored(spark, folder)["neurons"], path)


def responsive_neurons(spark: SparkSession, folder: str) -> DataFrame:
    t = stored(spark, folder)
    return coding.responsive_neurons(t["neurons"], t["trials"])


def stimulus_category_decoding(spark: SparkSession, folder: str) -> DataFrame:
    t = stored(spark, folder)
    return coding.stimulus_category_decoding(t["neurons"], t["trials"])


def burst_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    return coding.burst_overlaps(stored(spark, folder)["neurons"])


# ---- memory task ------------------------------------------------------------

def recognition_memory_roc(spark: SparkSession, folder: str) -> DataFrame:
    return memory.recognition_memory_roc(stored(spark, folder)["trials"])


def response_last_stimulus(spark: SparkSession, folder: str) -> DataFrame:
    return memory.response_last_stimulus(stored(spark, folder)["trials"])


def subsequent_memory_firing(spark: SparkSession, folder: str) -> DataFrame:
    t = stored(spark, folder)
    return memory.subsequent_memory_firing(t["neurons"], t["trials"])


# ---- stimuli, approximate summaries, clustering ---------------------------

def stimulus_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    return stim.stimulus_neighbours(catalog(spark, folder))


def approx_stimulus_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    return stim.approx_stimulus_neighbours(catalog(spark, folder))


def stimulus_search_neurons(spark: SparkSession, folder: str) -> DataFrame:
    t = stored(spark, folder)
    return stim.stimulus_search_neurons(catalog(spark, folder), t["neurons"], t["trials"])


def word_search_neurons(spark: SparkSession, folder: str, words: str = "violin") -> DataFrame:
    """Who fired while pictures that ``words`` describe were shown."""
    t = stored(spark, folder)
    return stim.word_search_neurons(catalog(spark, folder), t["neurons"], t["trials"], words)


def stimulus_word_neurons(spark: SparkSession, folder: str) -> DataFrame:
    """For every word that describes a stimulus, the neurons that fired while such an image was shown."""
    t = stored(spark, folder)
    return coding.stimulus_word_neurons(catalog(spark, folder), t["neurons"], t["trials"])


def stimulus_caption_embedding(spark: SparkSession, folder: str) -> DataFrame:
    return stim.stimulus_caption_embedding(catalog(spark, folder))


def approx_region_rate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return ap.approx_region_rate_quantiles(stored(spark, folder)["neurons"])


def approx_spike_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return ap.approx_spike_time_quantiles(stored(spark, folder)["neurons"])


def approx_distinct_stimuli(spark: SparkSession, folder: str) -> DataFrame:
    t = stored(spark, folder)
    return ap.approx_distinct_stimuli(t["neurons"], t["trials"])


def neuron_feature_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return km.neuron_feature_clusters(stored(spark, folder)["neurons"])


# ---- streams ----------------------------------------------------------------

def streaming_region_firing(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the stored neurons as a stream and return the always-current region summary."""
    work = new_run_dir(spark, "stream-regions")
    return streams.region_firing_stream(spark, f"{folder.rstrip('/')}/loaded_neurons.parquet", work)


def streaming_asset_watch(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the archive listing as a stream and return each recording file's sightings."""
    work = new_run_dir(spark, "stream-assets")
    return streams.asset_watch_stream(spark, f"{folder.rstrip('/')}/asset_listing.parquet", work)


def streaming_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load decoded sessions arriving as a stream into a new store; return its neurons."""
    work = new_run_dir(spark, "stream-ingest")
    store = Store.of_folder(folder, root=f"{work}/store")
    return streams.ingest_stream(spark, listing(spark, folder), f"{folder.rstrip('/')}/nwb_sessions.parquet", store, work)
