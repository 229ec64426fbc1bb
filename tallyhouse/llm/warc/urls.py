"""Canonicalise URLs so that captures of the same resource share a join key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    when,
)

# Query parameters that track the visitor and do not affect the content.
TRACKING_PARAMETER_PATTERN = r"(?i)^(?:utm_\w*|fbclid|gclid|msclkid)(?:=|$)"

# Captures scheme, userinfo, host with port, path and query. Based on RFC 3986, appendix B.
_URL_PATTERN = (
    r"^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*@)?([^/?#]+)([^?#]*)(?:\?([^#]*))?"
)


def canonical_url(url: Column) -> Column:
    """Normalise URL differences that cannot change the response; return null if there is no host.

    Scheme and host are lower-cased. Default ports, the fragment and tracking parameters are
    removed, the remaining parameters are sorted, and an empty path becomes ``/``.
    """
    scheme, userinfo, host, path, query = (
        regexp_extract(url, _URL_PATTERN, group) for group in range(1, 6)
    )
    origin = concat(lower(scheme), lit("://"), userinfo, lower(host))
    origin = regexp_replace(origin, "^(?:(http://.*):80|(https://.*):443)$", "$1$2")
    parameters = F.filter(
        split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETER_PATTERN)
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    base_url = concat(origin, regexp_replace(path, "^$", "/"))
    return when(url.rlike(_URL_PATTERN), concat_ws("?", base_url, query))
