"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout of game-log stamps, e.g. 2017-07-11 17:11:16,657.
LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss,SSS"
# Text layout of survey start and end stamps.
SURVEY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def session_of(log_file="log_file") -> Column:
    """Session name: the file's base name without its ``.csv`` suffix."""
    name = F.substring_index(col(log_file), "/", -1)
    # the log has a path in every row, so names are cut without a regular expression where they end as usual
    return F.when(name.endswith(".csv"), F.left(name, F.length(name) - 4)).otherwise(F.regexp_replace(name, r"\.csv$", ""))


def game_of(log_file="log_file") -> Column:
    """Game number from the folder name (``Experiment<g>`` or ``Overflow<g>``); null when absent."""
    # anchored, as the log has a path in every row
    digits = F.regexp_extract(F.substring_index(col(log_file), "/", -2), r"^(?:Experiment|Overflow)([0-9]+)/", 1)
    return digits.try_cast("int")


def game_of_strict(log_file="log_file") -> Column:
    """Like :func:`game_of` but fails the job on a path that names no game."""
    g = game_of(log_file)
    return F.when(g.isNotNull(), g).otherwise(
        F.raise_error(F.concat(F.lit("log file outside a game folder: "), F.coalesce(col(log_file), F.lit("NULL"))))
    ).cast("int")


def file_date(session="session") -> Column:
    """Date embedded in a session name such as ``e1_2017-07-04_000000``."""
    return F.try_to_date(F.regexp_extract(col(session), r"_([0-9]{4}-[0-9]{2}-[0-9]{2})_", 1), "yyyy-MM-dd")


def parse_ts(c, fmt: str = LOG_TIME_FORMAT) -> Column:
    """Zone-less timestamp from text; null when the text does not match ``fmt``."""
    return F.try_to_timestamp(col(c), F.lit(fmt)).cast("timestamp_ntz")


def strip_underscore(c) -> Column:
    """Remove one leading underscore, which the game server prefixes to some numbers."""
    return F.regexp_replace(col(c), r"^_", "")


def to_number(c) -> Column:
    """Lenient number: one leading ``_`` removed, then a safe cast to double."""
    return strip_underscore(c).try_cast("double")


def whole_number(c) -> Column:
    """Integer value of text made only of digits; null for practice rounds such as ``p1``."""
    return F.when(col(c).rlike(r"^[0-9]+$"), col(c).try_cast("int"))


def lenient_int(c) -> Column:
    """Integer after removing one leading ``_``; null unless the rest is all digits."""
    s = strip_underscore(c)
    return F.when(s.rlike(r"^[0-9]+$"), s.try_cast("int"))


def is_bot(pid="pid") -> Column:
    """Bots carry ids starting with ``dummy``."""
    return col(pid).startswith("dummy")


def platform_id(router_url="router_url") -> Column:
    """Game-platform id: the text after the last ``/`` of a router link, trimmed."""
    return F.trim(F.substring_index(col(router_url), "/", -1))


def device_family(user_agent="user_agent") -> Column:
    """Device family from a browser user agent, first match wins.

    iPad/iPhone covers ``iP`` followed by one of a, d, h, o, n, e or ``|``
    (so iPod matches too); then Windows, Android, Macintosh, X11 or Linux.
    """
    ua = col(user_agent)
    return (F.when(ua.rlike(r"iP[adhone|]"), "iPad/iPhone")
            .when(ua.contains("Windows"), "Windows")
            .when(ua.contains("Android"), "Android")
            .when(ua.contains("Macintosh"), "Mac")
            .when(ua.contains("X11") | ua.contains("Linux"), "Linux")
            .otherwise("Other"))


def country_of(panel_id="panel_id") -> Column:
    """Country of a panel id: ``_MA_`` Morocco, ``_PH_`` Philippines, else US."""
    p = col(panel_id)
    return F.when(p.contains("_MA_"), "MA").when(p.contains("_PH_"), "PH").otherwise("US")


def title_case(c) -> Column:
    """Capitalise the first letter of every run of letters and lower-case the rest.

    Unlike ``initcap`` this also capitalises after hyphens and apostrophes
    (``mary-jane`` becomes ``Mary-Jane``).
    """
    lowered = F.lower(F.trim(col(c)))
    parts = F.split(lowered, r"(?<=[^\p{L}])|(?=[^\p{L}])")
    return F.array_join(F.transform(parts, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.right(p, F.length(p) - 1))), "")


def null_safe_div(num, den) -> Column:
    return F.try_divide(col(num), col(den))
