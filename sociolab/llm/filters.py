"""How quality filters interact: what each removes first, redundantly, alone and on average.

A chain of filters is hard to judge by its totals, because what one removes another
would have removed as well.  The audit marks which filters each document fails, counts
the combinations, and derives from them the outcome of every order in which the filters
could run, without applying any order to the documents.

One filter needs other rows: a document fails it if a document with a smaller id has
the same text.  Those are found by a semi-join of the collection with itself on hash,
exact text and smaller id.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sociolab.llm.texts import read_table, store

BLANKS = " \t\n\x0b\f\r"
# Rows of one text that a task compares at most; more common texts are dealt over several tasks.
COPIES_PER_TASK = 20_000

# A document fails a filter if its condition holds.  Conditions see the columns text, words
# (array) and chars (code points).
TEXT_RULES: dict[str, Callable[[], Column]] = {
    "A": lambda: F.size("words") < 100,
    "B": lambda: 100 * F.size(F.array_distinct("words")) < 80 * F.size("words"),
    "C": lambda: 100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")) > 10 * F.col("chars"),
    "D": lambda: F.col("text").rlike(r"[#$%&*|]"),
}
COPY_RULE = "E"


def mark_failures(documents: DataFrame, rules: dict[str, Callable[[], Column]] = TEXT_RULES) -> DataFrame:
    """Per row of ``documents`` (``doc_id``, ``part``, ``text``): its failures as ``bits`` and the ``hash`` of its text."""
    trimmed = F.btrim("text", F.lit(BLANKS))
    measured = documents.select(
        "doc_id", "part", "text", F.length("text").alias("chars"),
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")).alias("words"))
    bits = sum((F.when(rule(), 1 << i).otherwise(0) for i, rule in enumerate(rules.values())), F.lit(0))
    return measured.select("doc_id", "part", bits.alias("bits"), F.xxhash64("text").alias("hash"))


def later_copies(documents: DataFrame, hashes: DataFrame) -> DataFrame:
    """``doc_id`` of the rows whose exact text a row with a smaller id has too.

    ``hashes`` holds the hash of every text.  Only texts whose hash occurs twice are
    shuffled.  They meet one row per distinct text, its smallest id; a text that very many
    rows share meets it in several tasks.
    """
    shared = store(hashes.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
                   .select("hash", F.ceil(F.col("n") / COPIES_PER_TASK).cast("int").alias("tasks")))
    rows = store(documents.select("doc_id", "text", F.xxhash64("text").alias("hash")).join(shared, "hash")
                 .withColumn("task", F.pmod(F.xxhash64("doc_id"), F.col("tasks")).cast("int")))
    first = (rows.groupBy("hash", "text", "tasks").agg(F.min("doc_id").alias("first_id"))
             .withColumn("task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1))).alias("first"))
    rows = rows.alias("row")
    same = [F.col(f"row.{c}") == F.col(f"first.{c}") for c in ("hash", "task", "text")]
    return rows.join(first, [*same, F.col("first.first_id") < F.col("row.doc_id")], "left_semi").select("doc_id")


def failure_counts(documents: DataFrame, labels: DataFrame, rules: dict[str, Callable[[], Column]] = TEXT_RULES) -> DataFrame:
    """Documents, good ones and toxic ones per ``part`` and combination of failures (``bits``).

    The last bit, after those of ``rules``, stands for a text that a smaller id has too.
    """
    marks = store(mark_failures(documents, rules))
    none = F.lit(0)
    united = (marks.select("doc_id", "part", "bits", none.alias("good"), none.alias("toxic"))
              .unionByName(later_copies(documents, marks).select(
                  "doc_id", F.lit(None).cast("string").alias("part"), F.lit(1 << len(rules)).alias("bits"), none.alias("good"), none.alias("toxic")))
              .unionByName(labels.select(
                  "doc_id", F.lit(None).cast("string").alias("part"), none.alias("bits"),
                  F.when(F.col("quality") == 1, 1).otherwise(0).alias("good"), F.when(F.col("toxic") == 1, 1).otherwise(0).alias("toxic"))))
    each = united.groupBy("doc_id").agg(F.max("part").alias("part"), F.bit_or("bits").alias("bits"), F.max("good").alias("good"),
                                        F.max("toxic").alias("toxic"))
    return (each.where(F.col("part").isNotNull()).groupBy("part", "bits")
            .agg(F.count("*").alias("docs"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")))


def audit_orders(counts: DataFrame, names: str) -> DataFrame:
    """Outcome of every step of every order of the filters ``names``, from the counts of failure combinations.

    ``names`` has one letter per bit.  ``shapley`` adds up what a filter removes over all
    orders: a document that fails k filters falls to each of them in one k-th of the orders.
    """
    orders = ["".join(p) for p in permutations(names)]
    place = {n: F.instr("filter_order", n) for n in names}
    steps = (counts.withColumn("filter_order", F.explode(F.array(*[F.lit(o) for o in orders])))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(names)))))
             .withColumn("own", sum((F.when(place[n] == F.col("step"), 1 << i).otherwise(0) for i, n in enumerate(names)), F.lit(0)))
             .withColumn("earlier", sum((F.when(place[n] < F.col("step"), 1 << i).otherwise(0) for i, n in enumerate(names)), F.lit(0))))
    fails = F.col("bits").bitwiseAND(F.col("own")) != 0
    gone = F.col("bits").bitwiseAND(F.col("earlier")) != 0

    def total(condition: Column, value: str | Column = "docs") -> Column:
        return F.sum(F.when(condition, F.col(value) if isinstance(value, str) else value).otherwise(0)).cast("long")

    return steps.groupBy("part", "filter_order", F.col("step").cast("int").alias("step")).agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("bits") == F.col("own")).alias("unique_fails"), total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"),
        total(fails, F.expr(f"docs * {len(orders)} div greatest(bit_count(bits), 1)")).alias("shapley"))


def audit_filters(documents: DataFrame, labels: DataFrame, part: str = "lang",
                  rules: dict[str, Callable[[], Column]] = TEXT_RULES) -> DataFrame:
    """Audit ``rules`` and the copy filter over ``documents`` (``doc_id``, ``text``, ``part``), per value of ``part``.

    A null text counts as an empty one and a null part as the part ``""``.  Rows with the
    same ``doc_id``, null included, count as one document that fails whatever one of them
    fails, and are no copies of each other; of several labels the worst and the best count.
    Labels without a document are ignored, further columns too, and an empty table has no
    parts and so no rows.  The number of orders grows with the factorial of the rules.
    """
    rows = documents.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    return audit_orders(failure_counts(rows, labels, rules), "".join(rules) + COPY_RULE)


def run_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents, by language."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


FILTER_AUDIT_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
failures AS (
    SELECT t.part, coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic, {
        'A': len(words) < 100,
        'B': 100 * len(list_distinct(words)) < 80 * len(words),
        'C': 100 * length(regexp_replace(t.text, '[^A-Z]', '', 'g')) > 10 * length(t.text),
        'D': regexp_matches(t.text, '[#$%&*|]'),
        'E': t.doc_id > min(t.doc_id) OVER (PARTITION BY t.text)} AS f
    FROM texts t LEFT JOIN labels l USING (doc_id)),
fails AS (
    SELECT part, good, toxic, concat(CASE WHEN f.A THEN 'A' ELSE '' END, CASE WHEN f.B THEN 'B' ELSE '' END, CASE WHEN f.C THEN 'C' ELSE '' END,
                                     CASE WHEN f.D THEN 'D' ELSE '' END, CASE WHEN f.E THEN 'E' ELSE '' END) AS failed
    FROM failures),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
    SELECT concat(a.x, b.x, c.x, d.x, e.x) AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
steps AS (SELECT filter_order, step, filter_order[step] AS own, filter_order[1:step - 1] AS earlier FROM orders, range(1, 6) s(step)),
outcome AS (
    SELECT part, filter_order, step, own, good, toxic, failed, contains(failed, own) AS fails_now,
           length(translate(failed, earlier, '')) < length(failed) AS gone
    FROM fails, steps),
result AS (
    SELECT part, filter_order, CAST(step AS INTEGER) AS step, own,
           count(*) FILTER (NOT fails_now AND NOT gone) AS kept, count(*) FILTER (fails_now AND NOT gone) AS removed,
           count(*) FILTER (fails_now AND gone) AS redundant, count(*) FILTER (failed = own) AS unique_fails,
           count(*) FILTER (fails_now AND NOT gone AND good) AS good_lost, count(*) FILTER (fails_now AND NOT gone AND toxic) AS toxic_lost
    FROM outcome GROUP BY ALL)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       CAST(sum(removed) OVER (PARTITION BY part, own) AS BIGINT) AS shapley
FROM result
"""
