"""Turn reply trees into training conversations, one per chosen branch.

A tree holds messages that answer each other.  Every way from its root to a message
without replies is a branch.  Branches are found by joining the replies with themselves,
which doubles the distance covered each time, ranked by the scores of their messages, and
written out with marks around each turn.  All of it is built from DataFrame functions.

The text of a message can hold the marks themselves.  Such strings get a backslash, so
that no text can end its turn, and :func:`read_turns` takes it away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sociolab.llm.texts import store

# Marks of the widespread ChatML template: START role newline text END newline.
START, END = "<|im_start|>", "<|im_end|>"
# Roles whose text a model learns to write.
TRAINED = ("assistant",)


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|``, and one more where there are some already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def replies_of_turns(conversations: DataFrame) -> DataFrame:
    """Conversations (``conv_id``, ``turn``, ``role``, ``text``) as trees in which each turn answers the one before.

    Rows go by ``turn``, null first, then by role and the hash of the text; repeated rows stay.
    """
    order = Window.partitionBy("tree").orderBy("turn", "role", "_hash")
    rows = conversations.select(F.col("conv_id").alias("tree"), "turn", "role", "text", F.xxhash64("text").alias("_hash"))
    numbered = rows.withColumn("message", F.row_number().over(order).cast("long"))
    return numbered.select("tree", "message", F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"), "role", "text",
                           F.lit(None).cast("double").alias("score"))


def branches(messages: DataFrame) -> DataFrame:
    """Every message of every branch: ``tree``, ``leaf``, ``message``, ``above`` (replies between the two) and ``score``.

    After each join the branches reach twice as far up, so their number of joins grows with
    the logarithm of the longest branch.  Only ids and scores are joined.
    """
    ids = store(messages.where(F.col("tree").isNotNull() & F.col("message").isNotNull())
                .groupBy("tree", "message").agg(F.min("parent").alias("parent"), F.max("score").cast("double").alias("score")))
    count = ids.count()
    parents = ids.select("tree", F.col("message").alias("parent"), F.col("score").alias("_score"))
    ups = ids.join(parents, ["tree", "parent"]).select("tree", F.col("message").alias("start"), F.col("parent").alias("message"), F.col("_score").alias("score"))
    leaves = ids.join(ups.select("tree", "message"), ["tree", "message"], "left_anti")
    none = F.lit(None).cast(ids.schema["message"].dataType)
    # rows with a leaf belong to a branch; rows with a start lead from that message to one further up
    state = store(leaves.select("tree", F.col("message").alias("leaf"), none.alias("start"), "message", F.lit(0).cast("long").alias("above"), "score")
                  .unionByName(ups.select("tree", none.alias("leaf"), "start", "message", F.lit(0).cast("long").alias("above"), "score")))
    reach = 1
    while True:
        found, ups = state.where("leaf IS NOT NULL"), state.where("start IS NOT NULL")
        if ups.isEmpty():
            return found.drop("start")
        if reach > count:
            # only a circle leads further up than there are messages
            return found.drop("start").join(ups.select("tree", F.col("start").alias("leaf")), ["tree", "leaf"], "left_anti")
        further = ups.select("tree", F.col("start").alias("message"), F.col("message").alias("_next"), F.col("score").alias("_score"))
        state = store(found.unionByName(state.join(further, ["tree", "message"]).select(
            "tree", "leaf", "start", F.col("_next").alias("message"), (F.col("above") + F.when(F.col("leaf").isNotNull(), reach).otherwise(0)).alias("above"),
            F.col("_score").alias("score"))))
        reach *= 2


def best_branches(paths: DataFrame, keep: int | None = 1) -> DataFrame:
    """The messages of the ``keep`` best branches of each tree (all if None), with ``rank`` from 1.

    The branch with the highest mean score comes first, branches without scores last; of
    equals the longer one, then the one with the smaller leaf.
    """
    branch = Window.partitionBy("tree", "leaf")
    scored = paths.withColumn("_mean", F.avg("score").over(branch)).withColumn("_length", F.count("*").over(branch))
    ranked = scored.withColumn("rank", F.dense_rank().over(
        Window.partitionBy("tree").orderBy(F.desc_nulls_last("_mean"), F.desc("_length"), "leaf")))
    return (ranked if keep is None else ranked.where(F.col("rank") <= keep)).select("tree", "leaf", "message", "above", "rank")


def format_branches(messages: DataFrame, keep: int | None = 1) -> DataFrame:
    """Conversations of the best branches: ``tree``, ``rank``, ``leaf`` and ``segments``.

    ``messages`` has ``tree``, ``message`` (its id), ``parent`` (null or unknown: a root),
    ``role``, ``text`` and ``score``.  The segments' ``text``, joined, is the conversation;
    where ``trained`` is true a model learns to write it.  Only whole texts of the roles in
    ``TRAINED`` are.

    A null role or text counts as an empty one.  Rows without ``tree`` or ``message`` are left
    out, and so are messages that answer each other in a circle.  Rows that repeat an id are
    one message with the first role and text in their order.  Further columns are ignored,
    and an empty table gives no rows.  One conversation has to fit into one row.
    """
    # above all, a newline would end the role
    role = F.replace(F.replace(F.coalesce("role", F.lit("")), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    texts = messages.select("tree", "message", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chosen = best_branches(branches(messages), keep)
    turns = (chosen.join(texts, ["tree", "message"]).groupBy("tree", "rank", "leaf")
             .agg(F.array_sort(F.collect_list(F.struct((-F.col("above")).alias("place"), "role", "text"))).alias("turns")))
    once = turns.withColumn("places", F.col("turns.place")).withColumn("turns", F.filter(
        "turns", lambda t, i: (i == 0) | (t["place"] != F.col("places")[F.greatest(i - 1, F.lit(0))])))

    def segments(turn: Column) -> Column:
        parts = [(F.concat(F.lit(START), escape(turn["role"]), F.lit("\n")), False), (escape(turn["text"]), None), (F.lit(f"{END}\n"), False)]
        return F.array(*[F.struct(text.alias("text"), (turn["role"].isin(*TRAINED) if trained is None else F.lit(trained)).alias("trained"))
                         for text, trained in parts])

    return once.select("tree", "rank", "leaf", F.flatten(F.transform("turns", segments)).alias("segments"))


def conversation_text(segments: Column) -> Column:
    """The whole conversation with its marks."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: Column) -> Column:
    """What a model learns to write, as its authors wrote it."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescape(s["text"])), "")


def read_turns(conversation: Column) -> Column:
    """Role and text of each turn of a formatted conversation, as they were before."""
    parts = F.split(conversation, r"<\|im_end\|>\n")

    def turn(part: Column) -> Column:
        role = F.substr(F.substring_index(part, "\n", 1), F.lit(len(START) + 1))
        role = F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
        return F.struct(role.alias("role"), unescape(F.substr(part, F.instr(part, "\n") + 1)).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and read it back: number of turns, and digests of the turns and of the learned text."""
    read = format_branches(replies_of_turns(conversations)).select(
        F.col("tree").alias("conv_id"), conversation_text(F.col("segments")).alias("formatted"), trained_text(F.col("segments")).alias("loss"))
    turns = read.select("conv_id", "loss", F.length("formatted").cast("long").alias("formatted_chars"), read_turns(F.col("formatted")).alias("turns"))
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
