"""Session exports in a folder keep every value as it was written."""

import csv
import datetime

import pytest

from sociolab.sources.logs import import_log_folder, read_event_logs

HEADER = ["id", "event", "datetime", "data name", "data value"]


def _write(path, rows, header=HEADER, end="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as out:
        csv.writer(out, lineterminator=end).writerows([header, *rows])


def test_values_names_and_other_files(spark, tmp_path):
    # made-up values that a careless reader would change
    values = ["007", " padded ", 'say "hi", then', "two\nlines\r\nand more", "back\\slash\\", "", "é, 😀", "'single'", "#x", "null", "\t"]
    rows = [[i, "clientLogIn", "2017-07-01 10:00:00,000", "k", v] for i, v in enumerate(values)]
    _write(tmp_path / "Experiment1/e1_2017-07-01_000001.csv", [*rows, rows[0]])
    _write(tmp_path / "deep/er folder/ex_2017-13-01_2.csv", [["x", "e", "d", "k", "v"]], end="\r\n")
    _write(tmp_path / "e3.csv", [[1, "e", "d", "k", "v"]])
    for other in ("Experiment1/notes.csv", "Experiment1/e1_summary.csv", "x1.csv"):
        _write(tmp_path / other, [["1", "2"]], ["a", "b"])
    got = [tuple(r) for r in import_log_folder(spark, str(tmp_path)).collect()]
    first = [("e1_2017-07-01_000001", 1, datetime.date(2017, 7, 1), r[0], *r[1:4], r[4] or None) for r in [*rows, rows[0]]]
    assert sorted(got, key=str) == sorted([*first, ("ex_2017-13-01_2", None, None, None, "e", "d", "k", "v"), ("e3", 3, None, 1, "e", "d", "k", "v")], key=str)
    files = {r["log_file"] for r in read_event_logs(spark, str(tmp_path)).select("log_file").distinct().collect()}
    assert files == {"Experiment1/e1_2017-07-01_000001.csv", "deep/er folder/ex_2017-13-01_2.csv", "e3.csv"}


def test_another_header_fails(spark, tmp_path):
    _write(tmp_path / "e1_2017-07-01_1.csv", [[1, "e", "d", "k", "v"]], ["id", "datetime", "event", "data name", "data value"])
    with pytest.raises(Exception, match="header"):
        import_log_folder(spark, str(tmp_path)).collect()
