"""Column expressions for names."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import length, lower, octet_length, translate, when


def lower_name(name: Column) -> Column:
    """Lowercase a name like ``lower``, with a fast path for the common ASCII case.

    The first call to ``lower`` in each JVM spends seconds loading Unicode tables.
    """
    is_ascii = length(name) == octet_length(name)
    lowered_ascii = translate(name, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lowered_ascii).otherwise(lower(name))
