"""The filter audit against reference SQL, and against filters applied one after another."""

from itertools import permutations

from sociolab.llm import filters
from tests.oracle import assert_same, duck

DOCS = "doc_id long, lang string, text string, bits string"
LABELS = "doc_id long, quality int, toxic int"


def test_matches_reference_sql(spark, sf001):
    assert assert_same(filters.run_filter_audit(spark, sf001), duck(sf001), filters.FILTER_AUDIT_SQL) == 4 * 600


def _apply(docs, labels):
    """Run every order over the documents, one filter at a time."""
    smallest = {}
    for doc_id, _, text in docs:
        smallest[text or ""] = min(doc_id, smallest.get(text or "", doc_id))

    def failed(doc):
        text = doc[2] or ""
        words = text.encode().split()
        return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text), "D": any(c in "#$%&*|" for c in text),
                "E": smallest[text] < doc[0]}

    good, toxic = ({d for d, *marks in labels if marks[i] == 1} for i in (0, 1))
    out = {}
    for part in {d[1] or "" for d in docs}:
        rows = {d[0]: failed(d) for d in docs if (d[1] or "") == part}
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = set(rows)
            for step, f in enumerate(order, 1):
                fails = {d for d in rows if rows[d][f]}
                removed = left & fails
                left = left - fails
                removed_by[f] += len(removed)
                out[part, order, step] = [len(left), len(removed), len(fails) - len(removed), sum(sum(rows[d].values()) == 1 for d in fails),
                                          len(removed & good), len(removed & toxic)]
        for (p, order, step), values in out.items():
            if p == part:
                values.append(removed_by[order[step - 1]])
    return out


def test_odd_rows_match_filters_applied_in_turn(spark):
    words = " ".join(f"w{i}" for i in range(120))
    docs = [(5, "en", words), (3, "en", words), (9, "de", words), (1, None, None), (2, None, ""), (4, "", " \t\n\x0b\f\r "),
            (6, "en", "LOUD " * 150), (7, "en", words + " 100%"), (8, "de", words + " x"), (10, "de", "a " * 200_000), (11, "de", "A"),
            (12, "en", words.upper())]
    labels = [(5, 1, 0), (3, 0, 1), (1, 1, 1), (7, None, 1), (99, 1, 1), (12, 0, None)]
    # an extra column has the name of one that the audit makes itself
    frame = spark.createDataFrame([(*d, "extra") for d in docs], DOCS)
    got = filters.audit_filters(frame, spark.createDataFrame(labels, LABELS)).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in got} == _apply([(d, lang, text) for d, lang, text in docs], labels)
    assert len(got) == 3 * 600


def test_a_very_common_text_is_compared_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(filters, "COPIES_PER_TASK", 7)
    docs = spark.range(100).selectExpr("id AS doc_id", "'x' AS lang", "if(id % 3 = 0, 'same', concat('t', id)) AS text")
    rows = docs.selectExpr("doc_id", "text", "xxhash64(text) AS hash")
    assert {r[0] for r in filters.later_copies(rows, rows).collect()} == set(range(3, 100, 3))


def test_equal_hashes_of_different_texts_are_no_copies(spark, monkeypatch):
    # a hash that is the same for every text
    monkeypatch.setattr(filters.F, "xxhash64", lambda *cols: filters.F.lit(7).cast("long"))
    rows = spark.createDataFrame([(1, "a", 7), (2, "b", 7), (3, "a", 7), (4, "c", 7)], "doc_id long, text string, hash long")
    assert [r[0] for r in filters.later_copies(rows, rows).collect()] == [3]


def test_empty_table_and_repeated_ids(spark):
    labels = spark.createDataFrame([], LABELS)
    assert filters.audit_filters(spark.createDataFrame([], DOCS), labels).count() == 0
    twice = spark.createDataFrame([(1, "en", "same", ""), (1, "en", "same", ""), (None, "en", "x", ""), (None, "en", "y", "")], DOCS)
    first = filters.audit_filters(twice, labels).where("filter_order = 'ABCDE' AND step = 1").first()
    # both documents are short, neither is a copy
    assert (first["kept"], first["removed"], first["unique_fails"]) == (0, 2, 2)
