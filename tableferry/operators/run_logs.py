"""Reports on the console logs of copy runs (``log_name, content``)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    instr,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    size,
    split,
    struct,
    substr,
    trim,
    try_element_at,
    when,
)

from tableferry.operators.lookup import Lookup
from tableferry.operators.specs import log_prefix
from tableferry.sources.workspace import materialize

# Markers that identify the summary and error lines in a log.
STATUS_MARKER = "Final Job Status:"
ELAPSED_MARKER = "Elapsed Time (Minutes):"
ERROR_MARKER = "ERROR:"

_LOG_NAME = r"(?s)\A(.*)-((?!0000)\d{4}-\d\d-\d\d_\d\d-\d\d-[0-5]\d)\.log\z"
_ERROR_CODE = r"\A(\d{3})(?:\s+|\z)"

# Patterns that mask the variable parts of a message, applied in order.
_MASKS = (
    (r"\b[A-Za-z][A-Za-z0-9+]*+://\S*[^\s,;:.)]", "<path>"),
    (r"(?<![^\s(])(?=[^\s(]*[/\\])[^\s(]*[^\s,;:()]", "<path>"),
    (r"(?<![^\s(])(?:[_.]\w[\w.-]*|\w[\w.-]*\.[A-Za-z]\w+)", "<path>"),
    (r"\b\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\b", "<id>"),
    (r"\b(?=\d*+[A-Fa-f])\p{XDigit}{8,}+\b", "<id>"),
    (r"\b\d++(?:[-.,:]\d++)*+(?=(?:[A-Za-z]{1,3})?\b)", "<num>"),
    (r"\b(?=[A-Za-z_]*+\d)\w++", "<id>"),
    (r"<path>(?: <path>)++", "<path>"),
)
# Paths containing spaces are only partly masked. These patterns match the leftover words.
_PATH_REMNANTS = (
    r"<path>(?: [^\s<]++){1,3} <path>",
    r"<path> [^\s<,;:)]++",
    r"[^\s>(]++ <path>",
)


def summarize_run_logs(logs: DataFrame, specs: DataFrame) -> DataFrame:
    """Return each log's pair, start time, final status, elapsed minutes and error line count."""
    timestamp = regexp_extract("log_name", _LOG_NAME, 2)
    started_at = regexp_replace(timestamp, r"_(..)-(..)-", " $1:$2:").try_cast(
        "timestamp_ntz"
    )
    prefix = when(started_at.isNotNull(), regexp_extract("log_name", _LOG_NAME, 1))
    elapsed = regexp_substr(
        _last_marker_value(ELAPSED_MARKER), lit(r"\A[0-9]+(?:\.[0-9]+)?\z")
    )
    parsed = logs.withColumn("lines", _split_lines()).select(
        "log_name",
        prefix.alias("prefix"),
        started_at.alias("started_at"),
        _last_marker_value(STATUS_MARKER).alias("final_status"),
        elapsed.cast("double").alias("elapsed_minutes"),
        size(_error_lines(col("lines"))).cast("bigint").alias("error_lines"),
    )
    pair_ids = specs.groupBy(log_prefix().alias("prefix")).agg(
        F.min("pair_id").alias("pair_id")
    )
    return (
        Lookup(pair_ids, "prefix")
        .join(parsed, "left")
        .select("log_name", "pair_id", *parsed.columns[2:])
    )


def error_templates(logs: DataFrame) -> DataFrame:
    """Group error messages into templates and count the lines and runs for each.

    Paths, ids and numbers are masked by regex. Templates that differ only in placeholder type are
    merged, since an id may be all digits. Finally, a template is merged into a more frequent one
    if they match once the words adjacent to a path are treated as part of that path.
    """
    message = trim(substr("line", lit(len(ERROR_MARKER) + 1)))
    template = regexp_replace(regexp_replace(message, _ERROR_CODE, ""), r"\s+", " ")
    for pattern, placeholder in _MASKS:
        template = regexp_replace(template, pattern, placeholder)
    code = regexp_extract(message, _ERROR_CODE, 1)
    error_counts = materialize(
        logs.select("log_name", explode(_error_lines(_split_lines())).alias("line"))
        .groupBy("log_name", code.alias("code"), template.alias("template"))
        .agg(count("*").alias("n_lines"), F.min("line").alias("example"))
    )
    return (
        Lookup(_cluster_templates(error_counts), "code", "template")
        .join(error_counts)
        .groupBy(
            col("code").try_cast("int").alias("error_code"),
            col("kind").alias("template"),
        )
        .agg(
            count_distinct("log_name").alias("n_runs"),
            F.sum("n_lines").alias("n_lines"),
            F.min("example").alias("example"),
        )
    )


def _cluster_templates(error_counts: DataFrame) -> DataFrame:
    """Map each ``code, template`` to its cluster's canonical template (``kind``)."""

    def normalize(template: Column | str) -> Column:
        return regexp_replace(template, "<path>|<id>|<num>", "<*>")

    templates = error_counts.groupBy("code", "template").agg(
        F.sum("n_lines").alias("n_lines")
    )
    clusters = templates.groupBy("code", normalize("template").alias("shape")).agg(
        F.sum("n_lines").alias("support"),
        F.max(struct("n_lines", "template"))["template"].alias("kind"),
    )
    variants = [
        regexp_replace("template", pattern, "<path>") for pattern in _PATH_REMNANTS
    ]
    candidates = array_distinct(array(*map(normalize, ["template", *variants])))
    best = F.max(
        struct("support", (col("shape") == normalize("template")).alias("own"), "kind")
    )
    return (
        templates.withColumn("shape", explode(candidates))
        .join(clusters, ["code", "shape"])
        .groupBy("code", "template")
        .agg(best["kind"].alias("kind"))
    )


def _split_lines() -> Column:
    return split("content", r"[\r\n]")


def _error_lines(lines: Column) -> Column:
    return F.filter(lines, lambda line: line.startswith(ERROR_MARKER))


def _last_marker_value(marker: str) -> Column:
    """Return the text after ``marker`` in the last matching entry of ``lines``, or null."""
    line = try_element_at(
        F.filter("lines", lambda text: text.contains(marker)), lit(-1)
    )
    return nullif(trim(substr(line, instr(line, marker) + len(marker))), lit(""))
