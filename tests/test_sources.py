"""Sources: decoding raw recording files with a caller's decoder, in parallel tasks."""

from __future__ import annotations

import datetime as dt
import json
import os

from golden import new_folder
from spikeweave.sources.archive import decode_files


def test_decode_files_reads_only_pending_files(spark, scratch):
    def decode(path: str, content: bytes) -> dict:
        # A made-up codec for the test: the file body is JSON holding one session document.
        # Defined here so it is shipped to the Python workers by value.
        doc = json.loads(content)
        doc["session_start_time"] = dt.datetime.fromisoformat(doc["session_start_time"])
        return doc

    root = new_folder(scratch, "raw")
    docs = {
        "a.nwb": {"identifier": "A", "session_start_time": "2020-01-01T00:00:00+00:00", "institution": "X",
                  "subject": {"subject_id": "P1", "age": "30", "sex": "F", "species": "human"},
                  "units": [{"spike_times": [1.0, 2.0], "electrodes": [{"location": "HPC"}],
                             "origClusterID": 1.0, "IsolationDist": 2.0, "SNR": 3.0}],
                  "trials": None},
        "b.nwb": {"identifier": "B", "session_start_time": "2020-01-02T00:00:00+00:00", "institution": None,
                  "subject": None, "units": [], "trials": None},
    }
    for name, doc in docs.items():
        with open(os.path.join(root, name), "w") as fh:
            json.dump(doc | {"path": name}, fh)
    pending = spark.createDataFrame([("a.nwb",)], "path string")
    rows = decode_files(spark, pending, root, decode).collect()
    assert [(r["path"], r["identifier"], len(r["units"])) for r in rows] == [("a.nwb", "A", 1)]
    assert rows[0]["units"][0]["spike_times"] == [1.0, 2.0]
