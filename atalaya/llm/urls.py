"""Column expressions for parsing URLs."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from atalaya.functions import ColumnOrName, as_column

# Common two-label public suffixes. Any single label is also treated as a public suffix.
PUBLIC_SUFFIXES = tuple(
    "ac.uk co.in co.jp co.nz co.uk co.za com.ar com.au com.br com.cn com.co com.mx gov.uk "
    "org.uk".split()
)

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_IP_ADDRESS_PATTERN = r"^(\d+(\.\d+){3}|\[.*\])\z"


def extract_host(url: ColumnOrName) -> Column:
    """Extract the host: the text after the first ``://`` up to ``/``, ``?`` or ``#``.

    ASCII letters are lowercased. Returns an empty string if the URL is null or has no ``://``.
    """
    return F.translate(
        _extract_url_part(url, 1), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )


def extract_path(url: ColumnOrName) -> Column:
    """Extract the path, without the query or fragment; empty if the URL has no host part."""
    return _extract_url_part(url, 2)


def normalize_hostname(host: ColumnOrName) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")


def public_suffix(
    hostname: ColumnOrName, suffixes: Collection[str] = PUBLIC_SUFFIXES
) -> Column:
    """Return the longest matching suffix, falling back to the last label; empty for an IP."""
    return F.when(as_column(hostname).rlike(_IP_ADDRESS_PATTERN), "").otherwise(
        _extract_domain_suffix(hostname, suffixes, 0)
    )


def registered_domain(
    hostname: ColumnOrName, suffixes: Collection[str] = PUBLIC_SUFFIXES
) -> Column:
    """Return the public suffix plus the preceding label (eTLD+1); IP addresses are unchanged."""
    hostname = as_column(hostname)
    return F.when(hostname.rlike(_IP_ADDRESS_PATTERN), hostname).otherwise(
        _extract_domain_suffix(hostname, suffixes, 1)
    )


def _extract_url_part(url: ColumnOrName, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, group)


def _extract_domain_suffix(
    hostname: ColumnOrName, suffixes: Collection[str], extra_labels: int
) -> Column:
    domain_suffix = F.substring_index(hostname, ".", -1 - extra_labels)
    for num_labels in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        is_listed = F.substring_index(hostname, ".", -num_labels).isin(*suffixes)
        longer_suffix = F.substring_index(hostname, ".", -num_labels - extra_labels)
        domain_suffix = F.when(is_listed, longer_suffix).otherwise(domain_suffix)
    return domain_suffix
