"""Column expressions for parsing URLs. All parts are empty for null or a URL without `://`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.llm.documents import ascii_lower

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def host(url: str) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, lowercasing ASCII letters."""
    return ascii_lower(_extract_url_part(url, 1))


def path(url: str) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return _extract_url_part(url, 2)


def address(url: str) -> Column:
    """Normalize a URL, dropping its scheme and fragment. Returns null if it has no host."""
    path_or_root = F.coalesce(F.nullif(path(url), F.lit("")), F.lit("/"))
    return F.when(
        host(url) != "",
        F.concat(F.lit("://"), host(url), path_or_root, _extract_url_part(url, 3)),
    )


def _extract_url_part(url: str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group), F.lit(""))
