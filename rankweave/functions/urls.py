"""URL helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """Host of a URL in lower case: the text after the first ``://`` up to
    the next ``/``, ``?``, ``#`` or the end; ``''`` when there is no ``://``."""
    return F.lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1))


def scheme_host_prefix(url: Column) -> Column:
    """Leading ``http://host`` or ``https://host`` of a URL (lower-case
    scheme, up to the next ``/``), or ``''`` when the URL does not start so."""
    return F.regexp_extract(url, r"(?s)^(https?://[^/]*)", 1)
