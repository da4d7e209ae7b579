"""Recruitment survey: validation, scale scoring, tenure, correlations and export harmonisation.

Scales (all items must be present, otherwise the scale is null):

* ten-item personality inventory: five means of an item and a reversed item;
* dominance: mean of 8 items and 8 reversed items;
* communal orientation: a sum of 14 items, 7 of them reversed;
* cultural orientation: four sums of four 9-point items.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sociolab.functions.columns import SURVEY_TIME_FORMAT, parse_ts, title_case
from sociolab.operators.relational import recode
from sociolab.operators.stats import t_two_sided_p
from sociolab.session import new_output_dir
from sociolab.sources.tables import read_table

# Reversed 7-point item x becomes 8 - x.
REVERSE_BASE = 8
# Ten-item personality scales: (item, reversed item) of block q6.
TIPI_SCALES = {
    "extraversion": ("q6_1", "q6_6"),
    "agreeableness": ("q6_7", "q6_2"),
    "conscientiousness": ("q6_3", "q6_8"),
    "emotional_stability": ("q6_9", "q6_4"),
    "openness": ("q6_5", "q6_10"),
}
# Dominance: q7 items 1-8 as answered, 9-16 reversed.
DOMINANCE_ITEMS = [f"q7_{i}" for i in range(1, 9)]
DOMINANCE_REVERSED = [f"q7_{i}" for i in range(9, 17)]
# Communal orientation: q8 items 1-14, of which these are reversed.
COMMUNAL_REVERSED = ["q8_3", "q8_4", "q8_6", "q8_9", "q8_10", "q8_12", "q8_13"]
COMMUNAL_ITEMS = [f"q8_{i}" for i in range(1, 15)]
# Cultural orientation sums over q9 items.
CULTURAL_SCALES = {
    "horiz_individualism": [f"q9_{i}" for i in range(1, 5)],
    "vert_individualism": [f"q9_{i}" for i in range(5, 9)],
    "horiz_collectivism": [f"q9_{i}" for i in range(9, 13)],
    "vert_collectivism": [f"q9_{i}" for i in range(13, 17)],
}
# All answers that the scales are made of: blocks q6 to q9.
ITEM_COLUMNS = [f"q{block}_{i}" for block, items in ((6, 10), (7, 16), (8, 14), (9, 16)) for i in range(1, items + 1)]
SCALES = list(TIPI_SCALES) + ["dominance", "communal"] + list(CULTURAL_SCALES)


def item(name: str) -> F.Column:
    """An item's answer, null when outside its range (1-7, or 1-9 for block q9)."""
    top = 9 if name.startswith("q9_") else 7
    c = F.col(name)
    return F.when((c >= 1) & (c <= top), c)


def reversed_item(name: str) -> F.Column:
    return F.lit(REVERSE_BASE) - item(name)


def score_scale(items, reversed_items=(), how: str = "mean") -> F.Column:
    """Mean or sum over items (reversed ones flipped); null if any item is null."""
    parts = [item(i) for i in items] + [reversed_item(i) for i in reversed_items]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    if how == "mean":
        return total / float(len(parts))
    if how == "sum":
        return total.cast("long")
    raise ValueError("how must be 'mean' or 'sum'")


def scale_columns() -> list[F.Column]:
    cols = [score_scale([a], [r]).alias(name) for name, (a, r) in TIPI_SCALES.items()]
    cols.append(score_scale(DOMINANCE_ITEMS, DOMINANCE_REVERSED).alias("dominance"))
    plain = [i for i in COMMUNAL_ITEMS if i not in COMMUNAL_REVERSED]
    cols.append(score_scale(plain, COMMUNAL_REVERSED, "sum").alias("communal"))
    cols += [score_scale(items, (), "sum").alias(name) for name, items in CULTURAL_SCALES.items()]
    return cols


def survey_scoring_table(survey: DataFrame) -> DataFrame:
    """One row per response with the twelve scale scores."""
    s = survey.distinct()
    return s.select("response_id", F.col("external_data_reference").alias("panel_id"), *scale_columns())


def write_scored_survey(survey: DataFrame, dictionary: DataFrame, path: str) -> None:
    """The scored table with item columns renamed to their descriptive names."""
    names = {r.label: r.verbose for r in dictionary.select("label", "verbose").collect()}
    s = survey.distinct()
    items = [c for c in s.columns if c in names and c not in ("response_id", "external_data_reference")]
    out = s.select("response_id", F.col("external_data_reference").alias("panel_id"),
                   *[F.col(c).alias(names[c]) for c in items], *scale_columns())
    out.write.parquet(path)


def valid_responses(survey: DataFrame, window_start=None, window_end=None, id_edits: DataFrame | None = None) -> DataFrame:
    """Completed, non-preview responses whose end date lies in an inclusive date window.

    ``id_edits`` (``recipient_email``, ``panel_id``) overrides the panel id of
    responses by e-mail; with edits, responses left without an id are dropped.
    """
    s = survey.distinct().filter((F.col("finished") == 1) & (F.col("status") == 0))
    if id_edits is not None:
        edits = id_edits.groupBy("recipient_email").agg(F.max("panel_id").alias("_edit"))
        s = (s.join(edits, "recipient_email", "left")
             .withColumn("external_data_reference", F.coalesce("_edit", "external_data_reference"))
             .filter(F.col("external_data_reference").isNotNull()).drop("_edit"))
    s = s.withColumn("end_ts", parse_ts("end_date", SURVEY_TIME_FORMAT))
    day = F.to_date("end_ts")
    if window_start is not None:
        s = s.filter(day >= F.lit(str(window_start)).cast("date"))
    if window_end is not None:
        s = s.filter(day <= F.lit(str(window_end)).cast("date"))
    return s.select("response_id", F.col("external_data_reference").alias("panel_id"), "end_ts")


def panel_tenure(panel: DataFrame, survey: DataFrame, as_of: str = "2017-06-01") -> DataFrame:
    """Days in the panel at ``as_of`` and minutes spent on the member's latest survey response."""
    start = F.try_to_date(F.col("membership_start_date"), "M/d/yyyy")
    p = panel.select("panel_id", start.alias("start_date"))
    p = p.withColumn("tenure_days", F.datediff(F.lit(as_of).cast("date"), F.col("start_date")).cast("int"))
    s = survey.select(F.col("external_data_reference").alias("panel_id"), "response_id",
                      parse_ts("start_date", SURVEY_TIME_FORMAT).alias("_s"), parse_ts("end_date", SURVEY_TIME_FORMAT).alias("_e"))
    latest = s.filter(F.col("panel_id").isNotNull()).groupBy("panel_id").agg(
        F.max(F.struct(F.col("_e"), F.col("response_id"), F.col("_s"))).alias("_r"))
    minutes = F.timestamp_diff("SECOND", F.col("_r._s"), F.col("_r._e")) / 60.0
    latest = latest.select("panel_id", minutes.alias("survey_minutes"))
    return p.join(latest, "panel_id", "left").select("panel_id", "start_date", "tenure_days", "survey_minutes")


def correlation_matrix(df: DataFrame, columns=tuple(SCALES)) -> DataFrame:
    """Pairwise Pearson r, pair counts and two-sided t-test p-values, in one aggregation pass."""
    cols = sorted(columns)
    pairs = [(x, y) for i, x in enumerate(cols) for y in cols[i + 1:]]
    aggs = []
    for k, (x, y) in enumerate(pairs):
        both = F.col(x).isNotNull() & F.col(y).isNotNull()
        xv = F.when(both, F.col(x).cast("double"))
        yv = F.when(both, F.col(y).cast("double"))
        aggs += [F.count(xv).alias(f"n{k}"), F.sum(xv).alias(f"sx{k}"), F.sum(yv).alias(f"sy{k}"),
                 F.sum(xv * xv).alias(f"sxx{k}"), F.sum(yv * yv).alias(f"syy{k}"), F.sum(xv * yv).alias(f"sxy{k}")]
    row = df.agg(*aggs).first()
    out = []
    for k, (x, y) in enumerate(pairs):
        n = row[f"n{k}"]
        r = p = None
        if n and n >= 3:
            sx, sy, sxx, syy, sxy = (row[f"{m}{k}"] for m in ("sx", "sy", "sxx", "syy", "sxy"))
            vx = sxx - sx * sx / n
            vy = syy - sy * sy / n
            if vx > 1e-12 * max(1.0, sxx) and vy > 1e-12 * max(1.0, syy):
                r = max(-1.0, min(1.0, (sxy - sx * sy / n) / math.sqrt(vx * vy)))
                if abs(r) >= 1.0:
                    p = 0.0
                else:
                    t = r * math.sqrt((n - 2) / (1 - r * r))
                    p = t_two_sided_p(t, n - 2)
        out.append((x, y, int(n or 0), r, p))
    return df.sparkSession.createDataFrame(out, "x string, y string, n long, r double, p double")


# Answers to the consent question and their codes.
CONSENT_CODES = {"I agree": 1, "I do not agree": 0}


def harmonize_waves(complete: DataFrame, partial: DataFrame, dictionary: DataFrame | None = None) -> DataFrame:
    """Stack complete and partial exports into one schema with a ``wave`` tag.

    Item columns are renamed from the dictionary, the consent answer is recoded to 1
    or 0, names are trimmed and title-cased, and columns missing from one export are
    padded with nulls.
    """

    def prep(df, wave):
        df = df.withColumn("recipient_first_name", title_case("recipient_first_name")).withColumn(
            "recipient_last_name", title_case("recipient_last_name")).withColumn("wave", F.lit(wave))
        df = recode(df, "^q3_consent$", CONSENT_CODES)
        if dictionary is not None:
            names = {r.label: r.verbose for r in dictionary.select("label", "verbose").collect()}
            df = df.select(*[F.col(c).alias(names.get(c, c)) for c in df.columns])
        return df

    return prep(complete, "complete").unionByName(prep(partial, "partial"), allowMissingColumns=True)


def split_waves(survey: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Complete (finished) and partial exports of one survey table, with all their columns."""
    s = survey.distinct()
    complete = s.filter(F.col("finished") == 1)
    partial = s.filter(F.coalesce(F.col("finished") != 1, F.lit(True)))
    return complete, partial


def roster_name_match(responses: DataFrame, roster: DataFrame) -> DataFrame:
    """Fill missing panel ids by matching last and first names (trimmed, case-folded) against a roster.

    ``roster`` has ``last_name``, ``first_name`` and ``panel_id``; a name pair
    claimed by several ids is ambiguous and gives no match.
    """
    def key(last, first):
        return F.concat_ws("|", F.lower(F.trim(last)), F.lower(F.trim(first)))

    r = (roster.select(key(F.col("last_name"), F.col("first_name")).alias("_k"), "panel_id").distinct()
         .groupBy("_k").agg(F.min("panel_id").alias("_pid"), F.count(F.lit(1)).alias("_ids"))
         .filter(F.col("_ids") == 1).drop("_ids"))
    resp = responses.withColumn("_k", key(F.col("recipient_last_name"), F.col("recipient_first_name")))
    out = resp.join(r, "_k", "left")
    cleaned = F.regexp_replace(F.regexp_replace(F.col("external_data_reference"), r"\.0$", ""), r"^nan$", "")
    given = F.when(cleaned != "", cleaned)
    return out.select("response_id", F.col("external_data_reference").alias("given_id"),
                      F.coalesce(given, F.col("_pid")).alias("panel_id"),
                      F.when(given.isNull() & F.col("_pid").isNotNull(), 1).otherwise(0).alias("matched_by_name"))


def run_valid_responses(spark, data_dir):
    return valid_responses(read_table(spark, data_dir, "survey_responses"))


def run_survey_scoring_table(spark, data_dir, out_dir=None):
    """Score the survey and write the table with descriptive item names."""
    survey = read_table(spark, data_dir, "survey_responses")
    write_scored_survey(survey, read_table(spark, data_dir, "item_dictionary"), out_dir or new_output_dir(spark, "scored-survey"))
    return survey_scoring_table(survey)


def run_panel_tenure(spark, data_dir):
    return panel_tenure(read_table(spark, data_dir, "panel_members"), read_table(spark, data_dir, "survey_responses"))


def run_correlation_matrix(spark, data_dir):
    return correlation_matrix(survey_scoring_table(read_table(spark, data_dir, "survey_responses")))


def run_harmonize_waves(spark, data_dir):
    complete, partial = split_waves(read_table(spark, data_dir, "survey_responses"))
    return harmonize_waves(complete, partial, read_table(spark, data_dir, "item_dictionary"))


def run_roster_name_match(spark, data_dir):
    survey = read_table(spark, data_dir, "survey_responses").distinct()
    roster = survey.filter(F.col("external_data_reference").isNotNull()).select(
        F.col("recipient_last_name").alias("last_name"), F.col("recipient_first_name").alias("first_name"),
        F.col("external_data_reference").alias("panel_id"))
    return roster_name_match(survey, roster)
