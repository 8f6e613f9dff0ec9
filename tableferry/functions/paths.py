"""Column expressions for slash-separated paths. Comparisons are exact and match whole segments."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    call_function,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    when,
)

LOG_FOLDER = "_delta_log"


def join_path(*parts: Column | str) -> Column:
    """Join path parts with slashes."""
    return concat_ws("/", *parts)


def path_prefixes(path: Column) -> Column:
    """Return all prefixes that end on a segment boundary: ``a/b`` gives ``a``, ``a/b``."""
    return transform(
        split(path, "/"),
        lambda _, index: call_function("substring_index", path, lit("/"), index + 1),
    )


def ancestors(path: Column) -> Column:
    """Return all ancestor folders of the path, outermost first."""
    return array_remove(path_prefixes(path), path)


def parent_folder(path: Column) -> Column:
    """Return the path before its last slash, or an empty string if it has none."""
    name_length = length(substring_index(path, "/", -1))
    return F.left(path, length(path) - name_length - 1)


def relative_to(path: Column, root: Column) -> Column:
    """Strip the root and the following slash from the path."""
    return substr(path, length(root) + 2)


def is_under_root(path: Column, root: Column) -> Column:
    """Return whether the path is under the root, at any depth."""
    return path.startswith(concat(root, lit("/")))


def paths_overlap(left: Column, right: Column) -> Column:
    """Return whether two folders are equal or one contains the other."""
    left = concat(left, lit("/"))
    right = concat(right, lit("/"))
    return left.startswith(right) | right.startswith(left)


def is_hidden(rel_path: Column) -> Column:
    """Return whether any segment starts with ``_`` or ``.``; table readers skip such paths."""
    return rel_path.rlike(r"(?:\A|/)[_.]")


def in_table_log(rel_path: Column) -> Column:
    """Return whether a path relative to a table root is in that table's Delta log."""
    return rel_path.startswith(f"{LOG_FOLDER}/")


def in_any_log(rel_path: Column) -> Column:
    """Return whether a path is in the Delta log of a table at any depth."""
    return in_table_log(rel_path) | rel_path.contains(f"/{LOG_FOLDER}/")


def table_root_from_log_path(location: Column) -> Column:
    """Extract the table root from the path of a Delta log file."""
    return regexp_extract(location, rf"(?s)\A(.*)/{LOG_FOLDER}/", 1)


def log_sort_key(location: Column) -> Column:
    """Return a sort key that orders Delta log files after the files they reference.

    Unversioned files come first, then each commit followed by the other files for its version,
    and finally the ``_last_checkpoint`` pointer.
    """
    name = substring_index(location, "/", -1)
    version = regexp_extract(name, r"\A[0-9]{20}", 0)
    return struct(
        name == "_last_checkpoint", version, name != concat(version, lit(".json"))
    )


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes once, as UTF-8.

    Plus signs and malformed escapes are preserved; invalid bytes become U+FFFD.
    """
    escaped = regexp_replace(text, r"%(?![0-9A-Fa-f]{2})", "%25")
    escaped = replace(escaped, lit("+"), lit("%2B"))
    # An encoded surrogate is three invalid bytes, but the JVM would emit a single U+FFFD for it.
    escaped = regexp_replace(escaped, r"(?i)%ED(?=%[AB])", "%FF")
    return when(text.contains("%"), url_decode(escaped)).otherwise(text)
