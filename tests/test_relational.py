import pytest
from pyspark.sql import functions as F

from sociolab.operators import relational as r


def test_pivot_and_melt_round_trip(spark):
    df = spark.createDataFrame([("a", "1"), ("a", "1"), ("a", "2"), ("b", "3")], "pid string, round string")
    wide = r.pivot_wide(df, ["pid"], "round", ["1", "2", "3"], prefix="r")
    got = {row.pid: (row.r1, row.r2, row.r3) for row in wide.collect()}
    assert got == {"a": (2, 1, 0), "b": (0, 0, 1)}
    long = r.to_long(wide, ["pid"], ["r1", "r2", "r3"])
    assert long.filter(F.col("value") > 0).count() == 3


def test_recode_and_reverse(spark):
    df = spark.createDataFrame([("Agree", "Disagree", 3)], "q1 string, q2 string, x int")
    out = r.recode(df, r"^q", {"Agree": "1", "Disagree": "2"}, cast="int").first()
    assert (out.q1, out.q2) == (1, 2)
    assert df.select(r.reverse_code("x", 7).alias("v")).first().v == 5


def test_keep_one_and_counts(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("b", 1, "z")], "k string, t int, v string")
    got = {row.k: (row.v, row.n) for row in r.keep_one(df, ["k"], ["t"], "last", "n").collect()}
    assert got == {"a": ("y", 2), "b": ("z", 1)}


def test_merge_sources_tags_first_frame(spark):
    a = spark.createDataFrame([("1", 5)], "id string, x int")
    b = spark.createDataFrame([("1", 6), ("2", 7)], "id string, y int")
    got = {row.id: row.source for row in r.merge_sources({"a": a, "b": b}, ["id"]).collect()}
    assert got == {"1": "a", "2": "b"}


def test_previous_value_respects_gaps(spark):
    df = spark.createDataFrame([("p", 1, 1), ("p", 2, 0), ("p", 4, 1)], "pid string, round int, a int")
    got = {row.round: row.prev for row in r.previous_value(df, ["pid"], "round", "a", "prev").collect()}
    assert got == {1: None, 2: 1, 4: None}


def test_drop_metadata_rows(spark):
    # made-up export: two header copies, a brace row, then answers
    rows = [("f", 0, "Q1", "Q2"), ("f", 1, "{\"ImportId\"}", "{\"ImportId\"}"), ("f", 2, "5", "6"), ("g", 0, "Q1", "Q2"),
            ("g", 1, "3", "4")]
    df = spark.createDataFrame(rows, "file string, pos int, q1 string, q2 string")
    got = sorted((row.file, row.pos) for row in r.drop_metadata_rows(df, "file", "pos").collect())
    assert got == [("f", 2), ("g", 1)]
    # no task has to take in a whole file, however large the tables are
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        assert "BroadcastHashJoin" in r.drop_metadata_rows(df, "file", "pos")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_spss_seconds(spark):
    row = spark.range(1).select(r.from_spss_seconds(F.lit(12219379200 + 86400)).alias("t")).first()
    assert str(row.t) == "1970-01-02 00:00:00"


@pytest.mark.parametrize("skip,want", [(False, None), (True, 1.5)])
def test_row_mean(spark, skip, want):
    df = spark.createDataFrame([(1, 2, None)], "a int, b int, c int")
    assert df.select(r.row_mean(["a", "b", "c"], skip).alias("m")).first().m == want


def test_read_event_logs_from_csv(spark, tmp_path):
    from sociolab.plans import network_game
    from sociolab.sources.logs import read_event_logs

    folder = tmp_path / "logs" / "Experiment1"
    folder.mkdir(parents=True)
    # a made-up two-event export in the game server's CSV layout
    (folder / "e1_2017-07-01_1.csv").write_text(
        "id,event,datetime,data name,data value\n"
        "1,initParameters,\"2017-07-01 10:00:00,000\",k,0.3\n"
        "2,cooperationEvent,\"2017-07-01 10:00:01,000\",pid,7\n"
        "2,cooperationEvent,\"2017-07-01 10:00:01,000\",round,1\n"
        "2,cooperationEvent,\"2017-07-01 10:00:01,000\",action,cooperate\n")
    (folder / "notes.csv").write_text("id,event\n1,x\n")
    log = read_event_logs(spark, str(tmp_path / "logs"))
    assert log.count() == 4
    assert {r.log_file for r in log.collect()} == {"Experiment1/e1_2017-07-01_1.csv"}
    cond = network_game.network_conditions(log).first()
    assert (cond.session, cond.condition) == ("e1_2017-07-01_1", "Fluid")
