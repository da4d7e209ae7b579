"""Tables that several analysis tables are made of are computed once, and paths are read alike at any depth."""

from pyspark import StorageLevel
from pyspark.sql import functions as F

from sociolab.functions.columns import game_of, session_of
from sociolab.operators.memo import stored
from sociolab.plans import network_game
from sociolab.sources.logs import game_rows
from tests.helpers import event_rows, log_frame


def test_stored_tables_are_computed_once_and_released(spark):
    log = log_frame(spark, event_rows("Experiment1/e1_a.csv", [(1, "cooperationEvent", {"pid": "p", "round": "1", "action": "cooperate"})]))
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(len(batch))
            yield batch

    watched = log.mapInPandas(counted, log.schema)
    with stored(watched, network_game.decisions):
        with stored(watched, network_game.decisions):
            assert network_game.decisions(watched).select("pid").collect()[0].pid == "p"
        assert network_game.decisions(watched).select("action").collect()[0].action == 1
        assert reads.value == log.count()
    assert network_game.decisions(watched).storageLevel == StorageLevel.NONE


def test_games_and_sessions_of_paths(spark):
    # made-up paths, some of which name no game
    paths = {"Experiment1/e1_a.csv": ("e1_a", 1), "logs/Overflow12/x.csv": ("x", 12), "/Experiment02/y.txt": ("y.txt", 2), "Experiment1": ("Experiment1", None),
             "Experiment1/deep/z.csv": ("z", None), "MyExperiment1/z.csv": ("z", None), "Experiment/z.csv": ("z", None), "Experiment1x/.csv": ("", None)}
    rows = spark.createDataFrame([(p,) for p in paths], "log_file string").select("log_file", session_of(), game_of()).collect()
    assert {r[0]: (r[1], r[2]) for r in rows} == paths
    log = spark.createDataFrame([(p, 1, "e", "d", k, "v") for p in paths for k in "ab"], "log_file string, id long, event string, datetime string, data_name string, data_value string")
    assert {r.log_file for r in game_rows(log, [2, 12], ["e"], ["a"]).where(F.col("data_name") == "a").collect()} == {"logs/Overflow12/x.csv", "/Experiment02/y.txt"}
