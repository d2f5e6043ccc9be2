"""Loads, purges and logs of stored tables: what they replace, what they leave alone, and how they repeat after a crash."""

from __future__ import annotations

import glob
import os

import pytest
from rollcall.schemas import IDENTITIES, REPORT
from rollcall.sinks import history, store

OTHER = "ffffffff-0000-0000-0000-000000000000"


def bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def folders(scratch):
    return {f"{name}_dir": os.path.join(scratch, name) for name in ("staged", "report", "outcomes")}


def test_an_empty_run_id_survives_storing(spark, scratch):
    row = {f.name: None for f in REPORT.fields} | {"run_id": "", "status": "Inactivo", "generated_at": None}
    rows = spark.createDataFrame([(*row.values(),)], ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in REPORT.fields))
    store.write_report(rows, scratch + "/report")
    assert [r.run_id for r in store.read_report(spark, scratch + "/report").where("run_id = ''").collect()] == [""]
    store.clear_runs(rows.select("run_id"), scratch + "/report", REPORT)
    assert store.read_report(spark, scratch + "/report").count() == 0


def snapshot(spark, people):
    """Directory rows that hold an id and an email."""
    return spark.createDataFrame([tuple({"id": i, "email": e}.get(c) for c in IDENTITIES.names) for i, e in people.items()], IDENTITIES)


def test_history_gives_the_directory_of_every_time(spark, scratch):
    path = scratch + "/history"
    loads = {"2025-01-01 00:00:00": {1: "a", 2: None, 3: "c"}, "2025-01-02 00:00:00.000001": {1: "a", 2: "b", 4: "d"}, "2025-01-03 00:00:00": {1: "A", 2: "b", 3: "c"}}

    def held(at):
        return {r.id: r.email for r in history.directory_at(spark, path, at).collect()}

    for at, people in loads.items():
        for wrong in ({9: "x"}, people, people):  # the first load at this time is repeated with other rows, then as it was
            history.record_snapshot(snapshot(spark, wrong), path, at)
            assert held(at) == wrong
    before = bag(history.directory_history(spark, path))
    history.record_snapshot(snapshot(spark, loads["2025-01-03 00:00:00"]), path, "2025-02-01")
    assert bag(history.directory_history(spark, path)) == before and len(before) == 7
    for at, people in loads.items():
        assert held(at) == people
    assert held("2024-12-31") == {} and held("2025-01-02") == loads["2025-01-01 00:00:00"]
    with pytest.raises(ValueError):
        history.record_snapshot(snapshot(spark, {}), path, "2025-01-15")
    history.record_snapshot(snapshot(spark, {}), path, "2025-03-01")
    assert held("2025-03-01") == {} and held("2025-02-28") == loads["2025-01-03 00:00:00"]
