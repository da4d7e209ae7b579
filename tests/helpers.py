"""Small builders for hand-made game logs used by the tests."""

from __future__ import annotations

LOG_SCHEMA = "log_file string, id long, event string, datetime string, data_name string, data_value string"


def event_rows(log_file, events, start="2017-07-01 10:00:00"):
    """Expand ``(id, event, {key: value})`` triples into long log rows.

    Stamps are made up: one second apart, in the log's own text layout.
    """
    rows = []
    for i, (eid, event, attrs) in enumerate(events):
        stamp = f"{start[:-2]}{i % 60:02d},000"
        for key, value in attrs.items():
            rows.append((log_file, eid, event, stamp, key, value))
    return rows


def log_frame(spark, rows):
    return spark.createDataFrame(rows, LOG_SCHEMA)
