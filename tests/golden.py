"""Small decoded-session documents built by the tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from spikeweave.schemas import ASSET_LISTING, RAW_SESSION, STORED
from spikeweave.sources.store import Store

UTC = dt.timezone.utc


def unit(spikes, locations=("HPC",), cluster=1.0, iso=10.0, snr=3.0):
    electrodes = None if locations is None else [{"location": loc} for loc in locations]
    return {"spike_times": None if spikes is None else [float(s) for s in spikes], "electrodes": electrodes,
            "origClusterID": cluster, "IsolationDist": iso, "SNR": snr}


def trial(tid, on=0.125, off=0.625, phase="learn", label="NA", category=1.0, image="img/0.jpg",
          response_time=0.75):
    base = float(tid)
    return {"id": tid, "stim_phase": phase, "start_time": base, "stop_time": base + 1.0,
            "stim_on_time": base + on, "stim_off_time": base + off, "delay1_time": base + 0.625,
            "delay2_time": base + 0.875, "stimCategory": category, "category_name": f"cat_{category}",
            "external_image_file": image, "new_old_labels_recog": label, "response_value": 1.0,
            "response_time": response_time}


def session(path, ident, subject_id, day, units, trials, age="30", institution="Inst"):
    subject = None if subject_id is None else {"subject_id": subject_id, "age": age, "sex": "F", "species": "human"}
    return {"path": path, "identifier": ident, "session_start_time": dt.datetime(2020, 1, day, tzinfo=UTC),
            "institution": institution, "subject": subject, "units": units, "trials": trials}


def golden_sessions():
    """Three files: A (3 units, 2 trials), B (2 units, no trial table), C (no units, 1 trial)."""
    return [
        session("a.nwb", "A", "P1", 1,
                [unit([1, 2, 3, 5], ("HPC", "AMY")), unit([0, 1], ("HPC",)), unit([7], ("AMY",))],
                [trial(0), trial(1)]),
        session("b.nwb", "B", "P1", 2, [unit([], ("HPC",)), unit([2, 2.5, 3.5], ("HPC",))], None),
        session("c.nwb", "C", "P2", 3, [], [trial(0)]),
    ]


def write_inputs(spark, root: str, sessions, extra_paths=()) -> str:
    """Write decoded documents and a listing of their paths into ``root``; returns the folder."""
    os.makedirs(root, exist_ok=True)
    spark.createDataFrame(sessions, RAW_SESSION).coalesce(1).write.mode("overwrite").parquet(
        f"{root}/nwb_sessions.parquet")
    listed = [s["path"] for s in sessions] + list(extra_paths)
    rows = [(p, f"id-{i}", 100, dt.datetime(2021, 1, 1, tzinfo=UTC)) for i, p in enumerate(listed)]
    spark.createDataFrame(rows, ASSET_LISTING).coalesce(1).write.mode("overwrite").parquet(
        f"{root}/asset_listing.parquet")
    return root


def empty_store_folder(spark, root: str) -> str:
    """A folder holding empty stored tables named like an earlier load."""
    for name, schema in STORED.items():
        spark.createDataFrame([], schema).coalesce(1).write.mode("overwrite").parquet(f"{root}/loaded_{name}.parquet")
    return root


def new_folder(base: str, label: str) -> str:
    path = os.path.join(base, f"{label}-{uuid.uuid4().hex[:8]}")
    os.makedirs(path)
    return path


def fresh_store(spark, base: str) -> tuple[str, Store]:
    """An input folder with empty earlier tables and a store appending under it."""
    folder = empty_store_folder(spark, new_folder(base, "inputs"))
    return folder, Store.of_folder(folder, root=f"{folder}/store")
