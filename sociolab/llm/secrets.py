"""Scan text for secrets, once per content and rule version.

Every text is addressed by the hash of its content.  A ledger remembers which rules,
in which version, have seen which content, and what they found.  A scan reads only
the pairs of content and rule version that the ledger lacks, appends the result, and
joins all findings back to every row that has the content: further copies, later
versions of a collection and unchanged rules cost no new scan.
"""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sociolab.llm.texts import count_kind, read_table, span_text
from sociolab.session import checkpoint_dir

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_SPANS = {
    "assign": lambda text: [m.span() for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 8],
    "access": lambda text: [m.span() for m in re.finditer(r"AKIA[A-Z0-9]{12,}", text)],
    "hex": lambda text: [m.span() for m in re.finditer(r"[0-9a-f]{32,}", text)],
    "private_key": lambda text: [m.span() for m in re.finditer(r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----", text)],
    "web_token": lambda text: [m.span() for m in re.finditer(r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}", text, re.A)],
}
# Raise a rule's version when its pattern changes: all content is then scanned again by that rule alone.
RULES = {"assign": 1, "access": 1, "hex": 1, "private_key": 1, "web_token": 1}
BASE_RULES = ("assign", "access", "hex")

LEDGER = "blob binary, rules array<string>, findings array<struct<start:int,end:int,kind:string>>"
_FINDINGS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger in ``folder``, empty if nothing was written there yet."""
    try:
        return spark.read.schema(LEDGER).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def update_ledger(documents: DataFrame, folder: str, rules: dict[str, int] = RULES, text: str = "text") -> None:
    """Scan what the ledger lacks for the texts of ``documents`` and append it.

    One copy of each content is shuffled, however many rows have it.
    """
    names = F.array(*[F.lit(f"{rule}:{version}") for rule, version in rules.items()])
    seen = read_ledger(documents.sparkSession, folder).groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("_seen"))
    blobs = address(documents, text).groupBy("blob").agg(F.first(text).alias("_text"))
    unseen = (blobs.join(seen, "blob", "left")
              .select("blob", "_text", F.array_except(names, F.coalesce("_seen", F.array().cast("array<string>"))).alias("rules"))
              .where(F.size("rules") > 0))

    def scan(batches):
        for batch in batches:
            found = []
            for value, wanted in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
                content, kinds = value.as_py(), [w.split(":")[0] for w in wanted]
                found.append([{"start": s, "end": e, "kind": k} for k in kinds for s, e in _SPANS[k](content)])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found, type=_FINDINGS)],
                                             names=["blob", "rules", "findings"])

    unseen.mapInArrow(scan, LEDGER).write.mode("append").parquet(folder)


def address(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``blob``, the content's SHA-256; a null text has the content of an empty one."""
    filled = documents.withColumn(text, F.coalesce(text, F.lit("")))
    return filled.withColumn("blob", F.unhex(F.sha2(text, 256)))


def find_secrets(documents: DataFrame, folder: str, rules: dict[str, int] = RULES, text: str = "text") -> DataFrame:
    """Update the ledger in ``folder`` and add ``secrets`` to each row: start, end and kind of each finding.

    Places count characters, the end is exclusive, and findings are in order of start
    and then of ``rules``.  Repeated rows get the same findings; an existing column
    named ``secrets`` or ``blob`` is replaced.
    """
    update_ledger(documents, folder, rules, text)
    current = [f"{rule}:{version}" for rule, version in rules.items()]
    order = F.create_map(*[x for i, rule in enumerate(rules) for x in (F.lit(rule), F.lit(i))])
    found = (read_ledger(documents.sparkSession, folder).where(F.size("findings") > 0)
             .select("blob", F.explode(F.filter("rules", lambda r: r.isin(current))).alias("rule"), "findings")
             .select("blob", F.inline(F.expr("filter(findings, f -> f.kind = split(rule, ':')[0])")))
             .groupBy("blob").agg(F.array_sort(F.collect_set(F.struct("start", order["kind"].alias("_n"), "end", "kind"))).alias("_all")))
    rows = address(documents.drop("secrets", "blob"), text).drop(text)
    return rows.join(found, "blob", "left").withColumn("secrets", F.expr(
        "transform(coalesce(_all, array()), s -> struct(s.start, s.end, s.kind))")).drop("blob", "_all")


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, with a ledger of its own in the shared folder."""
    folder = f"{checkpoint_dir(spark)}/secret-ledger-{uuid.uuid4().hex}"
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"), folder)
    return found.select("doc_id", *[count_kind("secrets", k).alias(f"n_{k}") for k in BASE_RULES],
                        F.sha2(span_text("secrets", BASE_RULES), 256).alias("base_sha256"), span_text("secrets").alias("spans"))
