"""Types inferred from arriving files, and files checked against known types."""

import os

import pandas as pd

from tabprep.operators import inference, profile
from tabprep.streaming import types
from tabprep.streaming.sources import file_stream

# Made-up exports: later files spoil some of the types that earlier ones suggest.
ARRIVALS = [
    {"ID": ["1", "2"], "VAR_1": ["1", None], "VAR_2": ["true", ""], "VAR_3": ["", None], "VAR_4": ["21MAR05:20", "02DEC95"]},
    {"ID": ["3", "3"], "VAR_1": ["1.5", "-2"], "VAR_2": ["false", "true"], "VAR_3": ["7", "8"], "VAR_4": ["", "x\n"]},
    {"ID": ["4", "5"], "VAR_1": ["3", "4"], "VAR_2": ["TRUE", ""], "VAR_3": ["5", "1\n"], "VAR_4": ["03JAN99", None]},
]


def arrive(inbox, i):
    os.makedirs(inbox, exist_ok=True)
    pd.DataFrame(ARRIVALS[i], dtype="string").to_parquet(f"{inbox}/{i}.parquet", index=False)


def test_types_follow_the_files_and_survive_restarts(spark, scratch):
    inbox = f"{scratch}/inbox"
    for i in range(len(ARRIVALS)):
        arrive(inbox, i)
        for _ in range(2):
            types.start_type_tracking(file_stream(spark, inbox), f"{scratch}/t", f"{scratch}/c").awaitTermination()
        whole = inference.infer_column_types(profile.value_counts(spark.read.parquet(inbox)))
        assert sorted(map(tuple, types.current_types(spark, f"{scratch}/t").collect())) == sorted(map(tuple, whole.collect()))
    changes = sorted(tuple(r) for r in types.type_changes(spark, f"{scratch}/t").select("variable", "was", "now", "batch").collect())
    assert changes == [("VAR_1", "integer", "double", 1), ("VAR_2", "boolean", "string", 2), ("VAR_3", "integer", "string", 2), ("VAR_4", "date", "string", 1)]


def test_misfits_are_set_aside_once(spark, scratch):
    inbox, known = f"{scratch}/inbox", {"VAR_1": "long", "VAR_2": "boolean", "VAR_3": "integer", "VAR_4": "date", "VAR_5": "double"}
    assert {tuple(r)[2:] for r in types.check_results(spark, known, f"{scratch}/t").collect()} == {(0, 0)}
    for arrived in ([0, 1], [2], []):
        for i in arrived:
            arrive(inbox, i)
        types.start_type_checks(file_stream(spark, inbox, 1), known, f"{scratch}/t", f"{scratch}/c").awaitTermination()
    got = {r["variable"]: (r["rows"], r["misfits"]) for r in types.check_results(spark, known, f"{scratch}/t").collect()}
    assert got == {"VAR_1": (6, 1), "VAR_2": (6, 1), "VAR_3": (6, 1), "VAR_4": (6, 1), "VAR_5": (6, 0)}
    aside = {tuple(r) for r in spark.read.parquet(f"{scratch}/t/misfits").select("ID", "variable", "value").collect()}
    assert aside == {("3", "VAR_1", "1.5"), ("4", "VAR_2", "TRUE"), ("5", "VAR_3", "1\n"), ("3", "VAR_4", "x\n")}
