"""Load rules: discovery, skip rules, first-write-wins, idempotence, restart after a stop."""

from __future__ import annotations

import pytest

from golden import fresh_store, golden_sessions, new_folder, session, trial, unit, write_inputs
from spikeweave.operators.integrity import integrity_check
from spikeweave.plans.ingest import StopAfterWrite, run_load, table_fingerprint
from spikeweave.schemas import STORED
from spikeweave.sources.archive import discover_assets, read_decoded, read_listing


def _load(spark, folder, store, **kw):
    return run_load(spark, read_listing(spark, f"{folder}/asset_listing.parquet"),
                    read_decoded(spark, f"{folder}/nwb_sessions.parquet"), store, **kw)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_discovery_is_exact_suffix(spark, scratch):
    folder = new_folder(scratch, "discover")
    write_inputs(spark, folder, golden_sessions(), extra_paths=["x.NWB", "x.nwb.json", "code/x.nwb.py", "a.nwb"])
    got = _rows(discover_assets(read_listing(spark, f"{folder}/asset_listing.parquet")), "path")
    assert got == [("a.nwb",), ("b.nwb",), ("c.nwb",)]


def test_loading_twice_equals_once_and_reports_recorded(spark, scratch):
    folder, store = fresh_store(spark, scratch)
    write_inputs(spark, folder, golden_sessions())
    _load(spark, folder, store)
    once = table_fingerprint(store, spark).collect()
    counts: dict = {}
    again = _load(spark, folder, store, counts=counts)
    assert table_fingerprint(store, spark).collect() == once
    assert {r["status"] for r in again.report.collect()} == {"recorded"}
    assert counts == {"subjects": 0, "neurons": 0, "trials": 0, "sessions": 0}


def test_lower_path_wins_subject_and_session(spark, scratch):
    # Made-up files: one subject in two files with different ages, one session in two files.
    folder, store = fresh_store(spark, scratch)
    docs = [session("p/2.nwb", "S2", "P9", 2, [unit([1, 2])], None, age="41"),
            session("p/1.nwb", "S1", "P9", 1, [unit([1, 3])], None, age="40"),
            session("p/3.nwb", "S1", "P9", 3, [unit([4, 5])], None, age="42")]
    write_inputs(spark, folder, docs)
    batch = _load(spark, folder, store)
    t = store.tables(spark)
    assert _rows(t["subjects"], "subject_id", "age") == [("P9", "40")]
    assert _rows(t["sessions"], "session_id", "nwb_asset_path") == [("S1", "p/1.nwb"), ("S2", "p/2.nwb")]
    assert _rows(batch.report, "path", "status") == [("p/1.nwb", "loaded"), ("p/2.nwb", "loaded"),
                                                     ("p/3.nwb", "skipped")]
    assert t["neurons"].count() == 2


def test_known_session_under_new_path_adds_nothing(spark, scratch):
    folder, store = fresh_store(spark, scratch)
    write_inputs(spark, folder, golden_sessions())
    _load(spark, folder, store)
    before = table_fingerprint(store, spark).collect()
    again = new_folder(scratch, "again")
    a_again = golden_sessions()[0] | {"path": "z/a-copy.nwb"}
    c_again = golden_sessions()[2] | {"path": "z/c-copy.nwb"}
    write_inputs(spark, again, [a_again, c_again])
    for _ in range(2):
        _load(spark, again, store)
    after = {r["table_name"]: r["n_rows"] for r in table_fingerprint(store, spark).collect()}
    assert after == {r["table_name"]: r["n_rows"] for r in before}


def test_edge_values(spark, scratch):
    # Made-up units: equal ends, reversed spikes, NaN SNR, no electrodes, NULL subject, labelled trials.
    folder, store = fresh_store(spark, scratch)
    docs = [session("e.nwb", "E", None, 5,
                    [unit([3, 3]), unit([5, 1], snr=float("nan")), unit([1, 2], locations=())],
                    [trial(10, response_time=float("nan")), trial(20)])]
    write_inputs(spark, folder, docs)
    _load(spark, folder, store)
    t = store.tables(spark)
    n = {r["unit_index"]: r for r in t["neurons"].collect()}
    assert n[0]["mean_firing_rate"] is None and n[1]["mean_firing_rate"] == -0.5
    assert n[1]["snr"] is None and n[2]["brain_region"] == "None"
    assert _rows(t["sessions"], "subject_id") == [("None",)]
    tr = sorted(t["trials"].collect(), key=lambda r: r["trial_index"])
    assert [r["trial_index"] for r in tr] == [10, 20]
    assert tr[0]["response_time"] != tr[0]["response_time"]


def test_two_batches_in_path_order_equal_one(spark, scratch):
    docs = golden_sessions()
    f1, s1 = fresh_store(spark, scratch)
    write_inputs(spark, f1, docs)
    _load(spark, f1, s1)
    f2, s2 = fresh_store(spark, scratch)
    part1, part2 = new_folder(scratch, "part1"), new_folder(scratch, "part2")
    write_inputs(spark, part1, docs[:1])
    write_inputs(spark, part2, docs[1:])
    _load(spark, part1, s2)
    _load(spark, part2, s2)
    assert table_fingerprint(s1, spark).collect() == table_fingerprint(s2, spark).collect()


@pytest.mark.parametrize("stop_after", ["subjects", "neurons", "trials", "sessions"])
def test_restart_after_any_write_equals_clean_run(spark, scratch, stop_after):
    docs = golden_sessions()
    clean_folder, clean = fresh_store(spark, scratch)
    write_inputs(spark, clean_folder, docs)
    _load(spark, clean_folder, clean)
    folder, store = fresh_store(spark, scratch)
    write_inputs(spark, folder, docs)
    with pytest.raises(StopAfterWrite):
        _load(spark, folder, store, stop_after=stop_after)
    _load(spark, folder, store)
    assert table_fingerprint(store, spark).collect() == table_fingerprint(clean, spark).collect()


def test_integrity_check_reports_violations(spark):
    # Made-up stored rows: a repeated subject key, a dangling session subject and a NULL one.
    subjects = spark.createDataFrame([("P1", None, None, None, None), ("P1", None, None, None, None)],
                                     STORED["subjects"])
    sessions = spark.createDataFrame([("S1", "P1", None, None), ("S2", "P7", None, None),
                                      ("S3", None, None, None)], STORED["sessions"])
    neurons = spark.createDataFrame([], STORED["neurons"])
    trials = spark.createDataFrame([], STORED["trials"])
    got = _rows(integrity_check(subjects, sessions, neurons, trials), "table_name", "rule", "key", "n_rows")
    assert got == [("sessions", "fk_missing", "P7", 1), ("subjects", "pk_duplicate", "P1", 2)]
    empty = integrity_check(*(spark.createDataFrame([], STORED[n]) for n in STORED))
    assert empty.count() == 0 and empty.columns == ["table_name", "rule", "key", "n_rows"]


def test_stop_inside_a_write_still_equals_clean_run(spark, scratch):
    docs = golden_sessions()
    clean_folder, clean = fresh_store(spark, scratch)
    write_inputs(spark, clean_folder, docs)
    _load(spark, clean_folder, clean)
    folder, store = fresh_store(spark, scratch)
    write_inputs(spark, folder, docs)
    with pytest.raises(StopAfterWrite):
        _load(spark, folder, store, stop_after="subjects")
    # Stand-in for a write cut short: only some of the planned neuron rows reach the store.
    from spikeweave.plans.ingest import plan_batch
    batch = plan_batch(spark, read_listing(spark, f"{folder}/asset_listing.parquet"),
                       read_decoded(spark, f"{folder}/nwb_sessions.parquet"), store)
    store.append("neurons", batch.rows["neurons"].where("unit_index = 0"), checked=True)
    _load(spark, folder, store)
    assert table_fingerprint(store, spark).collect() == table_fingerprint(clean, spark).collect()


@pytest.mark.parametrize("stop_after", ["subjects", "neurons", "trials", "sessions"])
def test_files_that_arrive_after_a_stop_get_ids_of_their_own(spark, scratch, stop_after):
    one = lambda name, ident: session(f"sub-1/{name}.nwb", ident, "P1", 3, [unit([1, 2]), unit([2, 4])], [trial(0), trial(1)])
    folder, store = fresh_store(spark, scratch)
    write_inputs(spark, folder, [one("m", "S1")])
    with pytest.raises(StopAfterWrite):
        _load(spark, folder, store, stop_after=stop_after)
    write_inputs(spark, folder, [one("a", "S0"), one("m", "S1"), one("z", "S2")])
    report = _load(spark, folder, store).report
    assert {r["status"] for r in report.collect()} == {"loaded"}
    for name, key in (("neurons", "neuron_id"), ("trials", "trial_id")):
        assert sorted(r[key] for r in store.read(spark, name).collect()) == [1, 2, 3, 4, 5, 6]
    assert store.read(spark, "sessions").count() == 3


def test_retry_keeps_the_decision_for_a_stored_session_without_neurons(spark, scratch):
    folder, store = fresh_store(spark, scratch)
    write_inputs(spark, folder, [session("sub-1/a.nwb", "S1", "P1", 3, [], [])])
    _load(spark, folder, store)
    write_inputs(spark, folder, [session("sub-1/b.nwb", "S1", "P1", 3, [unit([1, 2])], [trial(0)])])
    with pytest.raises(StopAfterWrite):
        _load(spark, folder, store, stop_after="neurons")
    _load(spark, folder, store)
    assert (store.read(spark, "neurons").count(), store.read(spark, "trials").count()) == (1, 1)
