"""The subject -> session -> neuron -> brain-region graph as node and edge tables.

Four node tables and three edge tables, each a plain DataFrame:

    subject_nodes(subject_id)      session_nodes(session_id, date)
    neuron_nodes(db_id, unit_index, brain_region)      region_nodes(name)
    has_session(subject_id, session_id)   has_neuron(session_id, db_id)
    located_in(db_id, name)

Every path pattern has a fixed length of at most three hops, so graph
queries are equi-joins along the edge tables.  Node upserts are an
anti-join plus a union; detaching a session is a set of anti-joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spikeweave.functions import utc_text
from spikeweave.schemas import FIRST_SEEN, GRAPH
from spikeweave.sources.store import exists, folder_names

Graph = dict[str, DataFrame]

NODE_KEYS = {
    "subject_nodes": ["subject_id"],
    "session_nodes": ["session_id"],
    "neuron_nodes": ["db_id"],
    "region_nodes": ["name"],
}
EDGE_KEYS = {
    "has_session": ["subject_id", "session_id"],
    "has_neuron": ["session_id", "db_id"],
    "located_in": ["db_id", "name"],
}
LABELS = {
    "subject_nodes": "Subject",
    "session_nodes": "Session",
    "neuron_nodes": "Neuron",
    "region_nodes": "BrainRegion",
}


def subject_nodes(sessions: DataFrame) -> DataFrame:
    """One Subject per distinct non-null stored session subject ('None' is a subject)."""
    return sessions.where(F.col("subject_id").isNotNull()).select("subject_id").distinct()


def session_nodes(sessions: DataFrame) -> DataFrame:
    """One Session per session_id; date is its lowest start time as UTC text, whole seconds."""
    return (sessions.where(F.col("session_id").isNotNull())
            .groupBy("session_id").agg(F.min("session_date").alias("d"))
            .select("session_id", F.concat(utc_text("d"), F.lit("+00:00")).alias("date")))


def region_nodes(neurons: DataFrame) -> DataFrame:
    """One BrainRegion per distinct non-null region name, exact text."""
    return (neurons.where(F.col("brain_region").isNotNull())
            .select(F.col("brain_region").alias("name")).distinct())


def neuron_nodes(neurons: DataFrame) -> DataFrame:
    """One Neuron per neuron_id; a repeated id takes the row with the lowest session, then unit."""
    return (neurons.where(F.col("neuron_id").isNotNull())
            .groupBy(F.col("neuron_id").alias("db_id"))
            .agg(F.min_by(F.struct("unit_index", "brain_region"),
                          F.struct("session_id", "unit_index")).alias("v"))
            .select("db_id", "v.unit_index", "v.brain_region"))


def has_session_edges(sessions: DataFrame) -> DataFrame:
    """Subject -> Session for each distinct stored pair with both ends present."""
    return (sessions.where(F.col("subject_id").isNotNull() & F.col("session_id").isNotNull())
            .select("subject_id", "session_id").distinct())


def has_neuron_edges(sessions: DataFrame, neurons: DataFrame) -> DataFrame:
    """Session -> Neuron, only where the session node exists."""
    known = sessions.where(F.col("session_id").isNotNull()).select("session_id").distinct()
    return (neurons.where(F.col("neuron_id").isNotNull())
            .select("session_id", F.col("neuron_id").alias("db_id"))
            .join(known, on="session_id", how="left_semi").distinct())


def located_in_edges(neurons: DataFrame) -> DataFrame:
    """Neuron -> BrainRegion for each neuron row with a region."""
    return (neurons.where(F.col("neuron_id").isNotNull() & F.col("brain_region").isNotNull())
            .select(F.col("neuron_id").alias("db_id"), F.col("brain_region").alias("name")).distinct())


def build_graph(sessions: DataFrame, neurons: DataFrame) -> Graph:
    """All seven node and edge tables from the stored sessions and neurons."""
    return {
        "subject_nodes": subject_nodes(sessions),
        "session_nodes": session_nodes(sessions),
        "neuron_nodes": neuron_nodes(neurons),
        "region_nodes": region_nodes(neurons),
        "has_session": has_session_edges(sessions),
        "has_neuron": has_neuron_edges(sessions, neurons),
        "located_in": located_in_edges(neurons),
    }


def write_graph(graph: Graph, path: str) -> None:
    """Write the seven tables under ``path`` (a new folder per graph version)."""
    for name, df in graph.items():
        df.select(*GRAPH[name].names).write.mode("errorifexists").parquet(f"{path}/{name}")


def read_graph(spark: SparkSession, path: str) -> Graph:
    return {name: spark.read.schema(schema).parquet(f"{path}/{name}") for name, schema in GRAPH.items()}


def _degree(edges: DataFrame, key: str, alias: str) -> DataFrame:
    return edges.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias(alias))


def node_report(graph: Graph) -> DataFrame:
    """label, node_key, date, unit_index, brain_region, out_degree, in_degree for every node."""
    hs, hn, li = graph["has_session"], graph["has_neuron"], graph["located_in"]
    typed = [
        ("Subject", graph["subject_nodes"].select(F.col("subject_id").alias("k")), _degree(hs, "subject_id", "o"), None),
        ("Session", graph["session_nodes"].select(F.col("session_id").alias("k"), "date"),
         _degree(hn, "session_id", "o"), _degree(hs, "session_id", "i")),
        ("Neuron", graph["neuron_nodes"].select(F.col("db_id").cast("string").alias("k"), "unit_index", "brain_region"),
         _degree(li.withColumn("db_id", F.col("db_id").cast("string")), "db_id", "o"),
         _degree(hn.withColumn("db_id", F.col("db_id").cast("string")), "db_id", "i")),
        ("BrainRegion", graph["region_nodes"].select(F.col("name").alias("k")), None, _degree(li, "name", "i")),
    ]
    parts = []
    for label, nodes, out_deg, in_deg in typed:
        df = nodes
        df = df.join(out_deg, on="k", how="left") if out_deg is not None else df.withColumn("o", F.lit(0))
        df = df.join(in_deg, on="k", how="left") if in_deg is not None else df.withColumn("i", F.lit(0))
        for c, t in (("date", "string"), ("unit_index", "int"), ("brain_region", "string")):
            if c not in df.columns:
                df = df.withColumn(c, F.lit(None).cast(t))
        parts.append(df.select(
            F.lit(label).alias("label"), F.col("k").alias("node_key"), "date", "unit_index", "brain_region",
            F.coalesce("o", F.lit(0)).cast("long").alias("out_degree"),
            F.coalesce("i", F.lit(0)).cast("long").alias("in_degree")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def detach_sessions(graph: Graph, session_ids: DataFrame) -> Graph:
    """Remove the given sessions, the neurons they reach, and every edge touching those nodes.

    Subject and BrainRegion nodes stay.  Idempotent: detaching twice equals once.
    """
    ids = session_ids.select("session_id").where(F.col("session_id").isNotNull()).distinct()
    removed_neurons = graph["has_neuron"].join(ids, on="session_id", how="left_semi").select("db_id").distinct()
    return {
        "subject_nodes": graph["subject_nodes"],
        "region_nodes": graph["region_nodes"],
        "session_nodes": graph["session_nodes"].join(ids, on="session_id", how="left_anti"),
        "neuron_nodes": graph["neuron_nodes"].join(removed_neurons, on="db_id", how="left_anti"),
        "has_session": graph["has_session"].join(ids, on="session_id", how="left_anti"),
        "has_neuron": (graph["has_neuron"].join(ids, on="session_id", how="left_anti")
                       .join(removed_neurons, on="db_id", how="left_anti")),
        "located_in": graph["located_in"].join(removed_neurons, on="db_id", how="left_anti"),
    }


def session_subgraph(graph: Graph, session_ids: DataFrame) -> Graph:
    """The given sessions with their subjects, neurons, regions and connecting edges."""
    ids = session_ids.select("session_id").where(F.col("session_id").isNotNull()).distinct()
    hs = graph["has_session"].join(ids, on="session_id", how="left_semi")
    hn = graph["has_neuron"].join(ids, on="session_id", how="left_semi")
    neurons = hn.select("db_id").distinct()
    li = graph["located_in"].join(neurons, on="db_id", how="left_semi")
    return {
        "subject_nodes": graph["subject_nodes"].join(hs.select("subject_id"), on="subject_id", how="left_semi"),
        "session_nodes": graph["session_nodes"].join(ids, on="session_id", how="left_semi"),
        "neuron_nodes": graph["neuron_nodes"].join(neurons, on="db_id", how="left_semi"),
        "region_nodes": graph["region_nodes"].join(li.select("name"), on="name", how="left_semi"),
        "has_session": hs, "has_neuron": hn, "located_in": li,
    }


def merge_graph(base: Graph, added: Graph) -> Graph:
    """Upsert ``added`` into ``base``: added nodes replace same-key nodes (last write wins)."""
    out = {}
    for name, keys in {**NODE_KEYS, **EDGE_KEYS}.items():
        cols = GRAPH[name].names
        kept = base[name].join(added[name].select(*keys), on=keys, how="left_anti")
        out[name] = kept.select(*cols).unionByName(added[name].select(*cols))
    return out


def replace_sessions(old: Graph, rebuilt: Graph, session_ids: DataFrame) -> Graph:
    """Detach the sessions from ``old`` and add their subgraph from ``rebuilt``."""
    return merge_graph(detach_sessions(old, session_ids), session_subgraph(rebuilt, session_ids))


def sessions_graph(sessions: DataFrame, neurons: DataFrame, session_ids: DataFrame) -> Graph:
    """The graph of the given stored sessions only; other sessions' rows are dropped before anything is built."""
    ids = session_ids.select("session_id").where(F.col("session_id").isNotNull()).distinct()
    own = sessions.join(ids, on="session_id", how="left_semi")
    return build_graph(own, neurons.join(own.select("session_id").distinct(), on="session_id", how="left_semi"))


@dataclass(frozen=True)
class GraphStore:
    """Stored versions of the graph, numbered from 0, each with the version that first held every node."""

    root: str

    def path(self, version: int) -> str:
        return f"{self.root.rstrip('/')}/{version}"

    def latest(self, spark: SparkSession) -> int | None:
        """The last version that was written to its end."""
        numbers = sorted((int(x) for x in folder_names(spark, self.root)), reverse=True)
        return next((v for v in numbers if exists(spark, f"{self.path(v)}/first_seen/_SUCCESS")), None)

    def read(self, spark: SparkSession, version: int) -> Graph:
        return read_graph(spark, self.path(version))

    def first_seen(self, spark: SparkSession, version: int) -> DataFrame:
        """label, node_key and first_version of every node that this or an earlier version holds."""
        return spark.read.schema(FIRST_SEEN).parquet(f"{self.path(version)}/first_seen")

    def write(self, spark: SparkSession, graph: Graph) -> int:
        """Store ``graph`` as the next version and return its number; ``first_seen`` comes last and completes it."""
        before = self.latest(spark)
        # A version that was never completed keeps its folder.
        version = max((int(x) for x in folder_names(spark, self.root)), default=-1) + 1
        write_graph(graph, self.path(version))
        stored = self.read(spark, version)
        nodes = [stored[name].select(F.lit(label).alias("label"), F.col(NODE_KEYS[name][0]).cast("string").alias("node_key"))
                 for name, label in LABELS.items()]
        seen = nodes[0].unionByName(nodes[1]).unionByName(nodes[2]).unionByName(nodes[3]).withColumn("first_version", F.lit(version))
        if before is not None:
            seen = (seen.unionByName(self.first_seen(spark, before)).groupBy("label", "node_key")
                    .agg(F.min("first_version").alias("first_version")))
        seen.write.parquet(f"{self.path(version)}/first_seen")
        return version

    def replace_sessions(self, spark: SparkSession, stored: dict[str, DataFrame], session_ids: DataFrame) -> int:
        """Store a new version in which the given sessions are as in the ``stored`` tables; all others stay."""
        session_ids = session_ids.select("session_id").distinct()
        fresh = sessions_graph(stored["sessions"], stored["neurons"], session_ids)
        return self.write(spark, merge_graph(detach_sessions(self.read(spark, self.latest(spark)), session_ids), fresh))


def fewest_hops(graph: Graph, folder: str) -> DataFrame:
    """Every node that can be reached from the lowest subject, its distance in edges, and a node one hop nearer.

    Breadth-first search, one join of the last frontier with the edges per
    hop.  Edges go both ways, so what a frontier finds anew is all but itself
    and the frontier before it.  Each frontier is written under ``folder``.
    """
    spark = graph["has_session"].sparkSession

    def node(label: str, key: str) -> Column:
        return F.struct(F.lit(label).alias("label"), F.col(key).cast("string").alias("node_key"))

    ends = [("has_session", ("Subject", "subject_id"), ("Session", "session_id")), ("has_neuron", ("Session", "session_id"), ("Neuron", "db_id")),
            ("located_in", ("Neuron", "db_id"), ("BrainRegion", "name"))]
    both = [graph[name].select(node(*x).alias("node"), node(*y).alias("next")) for name, a, b in ends for x, y in ((a, b), (b, a))]
    edges = both[0]
    for part in both[1:]:
        edges = edges.unionByName(part)
    edges.write.parquet(f"{folder}/edges")
    edges = spark.read.parquet(f"{folder}/edges")
    start = graph["subject_nodes"].agg(F.min("subject_id").alias("k")).where("k is not null")
    frontier, hops, known = start.select(node("Subject", "k").alias("node"), F.lit(None).cast(edges.schema["node"].dataType).alias("previous")), 0, None
    while True:
        frontier.write.parquet(f"{folder}/reached/hops={hops}")
        last = spark.read.parquet(f"{folder}/reached/hops={hops}")
        if last.isEmpty():
            break
        known = last.select("node") if known is None else known.unionByName(last.select("node"))
        frontier = (edges.join(last.select("node"), "node").groupBy(F.col("next").alias("node")).agg(F.min("node").alias("previous"))
                    .join(known, "node", "left_anti"))
        hops, known = hops + 1, last.select("node")
    return spark.read.schema(last.schema.add("hops", "integer")).parquet(f"{folder}/reached").select(
        "node.label", "node.node_key", "hops", F.col("previous.label").alias("previous_label"), F.col("previous.node_key").alias("previous_key"))


def graph_summary(graph: Graph) -> DataFrame:
    """Node count per label, as a one-element label list, largest first."""
    parts = [graph[name].agg(F.count(F.lit(1)).alias("count")).select(
        F.array(F.lit(label)).alias("labels"), "count") for name, label in LABELS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("count") > 0).orderBy(F.desc("count"), F.asc("labels"))


def brain_regions(graph: Graph) -> DataFrame:
    """Incoming LOCATED_IN edges per region node (one per neuron), largest first."""
    edges = (graph["located_in"]
             .join(graph["neuron_nodes"].select("db_id"), on="db_id", how="left_semi")
             .join(graph["region_nodes"], on="name", how="left_semi"))
    return (edges.groupBy(F.col("name").alias("brain_region"))
            .agg(F.count(F.lit(1)).alias("n_neurons"))
            .orderBy(F.desc("n_neurons"), F.asc("brain_region")))


def _session_neuron_region(graph: Graph) -> DataFrame:
    return (graph["session_nodes"].withColumnRenamed("date", "session_date")
            .join(graph["has_neuron"], on="session_id")
            .join(graph["neuron_nodes"], on="db_id")
            .join(graph["located_in"], on="db_id")
            .join(graph["region_nodes"], on="name")
            .select("session_id", "session_date", F.col("db_id").alias("neuron_id"), "unit_index",
                    "brain_region", F.col("name").alias("region_name")))


def experiment_flow(graph: Graph, limit: int = 100) -> DataFrame:
    """The first ``limit`` subject-session-neuron-region paths in key order."""
    paths = (graph["subject_nodes"].join(graph["has_session"], on="subject_id")
             .join(_session_neuron_region(graph), on="session_id"))
    return (paths.select("subject_id", "session_id", "session_date", "neuron_id", "unit_index",
                         "brain_region", "region_name")
            .orderBy("subject_id", "session_id", "neuron_id", "region_name").limit(limit))


def neuron_clusters(graph: Graph, limit: int = 100) -> DataFrame:
    """The first ``limit`` session-neuron-region paths in key order (no clustering is done)."""
    return (_session_neuron_region(graph)
            .orderBy("session_id", "neuron_id", "region_name").limit(limit))


def multi_region_sessions(graph: Graph) -> DataFrame:
    """Sessions whose neurons reach two or more distinct regions, with their unit count."""
    paths = _session_neuron_region(graph)
    return (paths.groupBy("session_id")
            .agg(F.sort_array(F.collect_set("region_name")).alias("regions"),
                 F.count(F.lit(1)).alias("unit_count"))
            .where(F.size("regions") > 1)
            .orderBy(F.desc("unit_count"), F.asc("session_id")))


# DuckDB statement of graph_build's node and edge tables from the stored tables.
GRAPH_CTE = """
sn AS (SELECT DISTINCT subject_id FROM loaded_sessions WHERE subject_id IS NOT NULL),
ssn AS (SELECT session_id, strftime(min(session_date) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || '+00:00' AS date
        FROM loaded_sessions WHERE session_id IS NOT NULL GROUP BY session_id),
nn AS (SELECT db_id, unit_index, brain_region FROM
         (SELECT neuron_id AS db_id, unit_index, brain_region,
                 row_number() OVER (PARTITION BY neuron_id ORDER BY session_id, unit_index) AS k
          FROM loaded_neurons WHERE neuron_id IS NOT NULL) WHERE k = 1),
rn AS (SELECT DISTINCT brain_region AS name FROM loaded_neurons WHERE brain_region IS NOT NULL),
hs AS (SELECT DISTINCT subject_id, session_id FROM loaded_sessions
       WHERE subject_id IS NOT NULL AND session_id IS NOT NULL),
hn AS (SELECT DISTINCT session_id, neuron_id AS db_id FROM loaded_neurons
       WHERE neuron_id IS NOT NULL AND session_id IN (SELECT session_id FROM ssn)),
li AS (SELECT DISTINCT neuron_id AS db_id, brain_region AS name FROM loaded_neurons
       WHERE neuron_id IS NOT NULL AND brain_region IS NOT NULL),
snr AS (SELECT ssn.session_id, ssn.date AS session_date, nn.db_id AS neuron_id, nn.unit_index, nn.brain_region,
               rn.name AS region_name
        FROM ssn JOIN hn ON hn.session_id = ssn.session_id JOIN nn ON nn.db_id = hn.db_id
        JOIN li ON li.db_id = nn.db_id JOIN rn ON rn.name = li.name)
"""

GRAPH_SUBJECT_NODES_SQL = f"WITH {GRAPH_CTE} SELECT subject_id FROM sn"
GRAPH_SESSION_NODES_SQL = f"WITH {GRAPH_CTE} SELECT session_id, date FROM ssn"
GRAPH_NEURON_NODES_SQL = f"WITH {GRAPH_CTE} SELECT db_id, unit_index, brain_region FROM nn"
GRAPH_REGION_NODES_SQL = f"WITH {GRAPH_CTE} SELECT name FROM rn"
GRAPH_HAS_SESSION_EDGES_SQL = f"WITH {GRAPH_CTE} SELECT subject_id, session_id FROM hs"
GRAPH_HAS_NEURON_EDGES_SQL = f"WITH {GRAPH_CTE} SELECT session_id, db_id FROM hn"
GRAPH_LOCATED_IN_EDGES_SQL = f"WITH {GRAPH_CTE} SELECT db_id, name FROM li"

_NODE_REPORT = """
SELECT 'Subject' AS label, sn.subject_id AS node_key, NULL::VARCHAR AS date, NULL::INTEGER AS unit_index,
       NULL::VARCHAR AS brain_region,
       (SELECT count(*) FROM {hs} e WHERE e.subject_id = sn.subject_id) AS out_degree, 0::BIGINT AS in_degree
FROM {sn} sn
UNION ALL
SELECT 'Session', s.session_id, s.date, NULL, NULL,
       (SELECT count(*) FROM {hn} e WHERE e.session_id = s.session_id),
       (SELECT count(*) FROM {hs} e WHERE e.session_id = s.session_id)
FROM {ssn} s
UNION ALL
SELECT 'Neuron', n.db_id::VARCHAR, NULL, n.unit_index, n.brain_region,
       (SELECT count(*) FROM {li} e WHERE e.db_id = n.db_id),
       (SELECT count(*) FROM {hn} e WHERE e.db_id = n.db_id)
FROM {nn} n
UNION ALL
SELECT 'BrainRegion', r.name, NULL, NULL, NULL, 0, (SELECT count(*) FROM {li} e WHERE e.name = r.name)
FROM {rn} r
"""

GRAPH_BUILD_SQL = f"WITH {GRAPH_CTE} " + _NODE_REPORT.format(
    sn="sn", ssn="ssn", nn="nn", rn="rn", hs="hs", hn="hn", li="li")

GRAPH_DETACH_SESSION_SQL = f"""
WITH {GRAPH_CTE},
ids AS (SELECT DISTINCT identifier AS session_id FROM nwb_sessions WHERE identifier IS NOT NULL),
gone AS (SELECT DISTINCT db_id FROM hn WHERE session_id IN (SELECT session_id FROM ids)),
ssn2 AS (SELECT * FROM ssn WHERE session_id NOT IN (SELECT session_id FROM ids)),
nn2 AS (SELECT * FROM nn WHERE db_id NOT IN (SELECT db_id FROM gone)),
hs2 AS (SELECT * FROM hs WHERE session_id NOT IN (SELECT session_id FROM ids)),
hn2 AS (SELECT * FROM hn WHERE session_id NOT IN (SELECT session_id FROM ids) AND db_id NOT IN (SELECT db_id FROM gone)),
li2 AS (SELECT * FROM li WHERE db_id NOT IN (SELECT db_id FROM gone)),
rep AS ({_NODE_REPORT.format(sn="sn", ssn="ssn2", nn="nn2", rn="rn", hs="hs2", hn="hn2", li="li2")})
SELECT label, node_key, out_degree, in_degree FROM rep
"""

# The distances only: several nodes can be one hop nearer.
FEWEST_HOPS_SQL = f"""
WITH RECURSIVE {GRAPH_CTE},
e0 AS (SELECT 'Subject' AS l, subject_id AS k, 'Session' AS m, session_id AS j FROM hs
       UNION ALL SELECT 'Session', session_id, 'Neuron', db_id::VARCHAR FROM hn
       UNION ALL SELECT 'Neuron', db_id::VARCHAR, 'BrainRegion', name FROM li),
e AS (SELECT * FROM e0 UNION ALL SELECT m, j, l, k FROM e0),
w AS (SELECT 'Subject' AS l, min(subject_id) AS k, 0 AS hops FROM sn HAVING min(subject_id) IS NOT NULL
      UNION SELECT e.m, e.j, w.hops + 1 FROM w JOIN e ON e.l = w.l AND e.k = w.k WHERE w.hops < 12)
SELECT l AS label, k AS node_key, min(hops)::INTEGER AS hops FROM w GROUP BY 1, 2
"""

GRAPH_SUMMARY_SQL = f"""
WITH {GRAPH_CTE}
SELECT * FROM (
  SELECT ['Subject'] AS labels, (SELECT count(*) FROM sn) AS count
  UNION ALL SELECT ['Session'], (SELECT count(*) FROM ssn)
  UNION ALL SELECT ['Neuron'], (SELECT count(*) FROM nn)
  UNION ALL SELECT ['BrainRegion'], (SELECT count(*) FROM rn)) WHERE count > 0
"""

BRAIN_REGIONS_SQL = f"""
WITH {GRAPH_CTE}
SELECT li.name AS brain_region, count(*) AS n_neurons FROM li JOIN nn ON nn.db_id = li.db_id GROUP BY li.name
"""

EXPERIMENT_FLOW_SQL = f"""
WITH {GRAPH_CTE}
SELECT sn.subject_id, snr.session_id, snr.session_date, snr.neuron_id, snr.unit_index, snr.brain_region,
       snr.region_name
FROM sn JOIN hs ON hs.subject_id = sn.subject_id JOIN snr ON snr.session_id = hs.session_id
ORDER BY sn.subject_id, snr.session_id, snr.neuron_id, snr.region_name LIMIT 100
"""

NEURON_CLUSTERS_SQL = f"""
WITH {GRAPH_CTE}
SELECT session_id, session_date, neuron_id, unit_index, brain_region, region_name FROM snr
ORDER BY session_id, neuron_id, region_name LIMIT 100
"""

MULTI_REGION_SESSIONS_SQL = f"""
WITH {GRAPH_CTE}
SELECT session_id, list_sort(list(DISTINCT region_name)) AS regions, count(*) AS unit_count
FROM snr GROUP BY session_id HAVING count(DISTINCT region_name) > 1
"""
