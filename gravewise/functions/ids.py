"""Stable identifiers derived from record content."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Salt appended to every canonical plot id hash and cache key, as in the
# existing plot index and cache: '<sector>::<id>::847', '<id>::<kind>::granite'.
PLOT_UUID_SALT = "847"
CACHE_KEY_SALT = "granite"


def canonical_plot_uuid(sector, norm_id) -> Column:
    """UUID-shaped text from SHA-256 of 'sector::norm_id::847'.

    Layout 8-4-4-4-12 of the lower-case hex digest, with hex digit 13 replaced by
    '4'.  The variant digit is left as hashed, so this is stable but not an
    RFC 4122 UUID.
    """
    h = F.sha2(F.concat(sector, F.lit("::"), norm_id, F.lit("::" + PLOT_UUID_SALT)), 256)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.substring(h, 17, 4), F.substring(h, 21, 12))


def cache_key(plot_id, kind) -> Column:
    """MD5 hex of '<plot_id>::<kind>::granite'."""
    return F.md5(F.concat(plot_id.cast("string"), F.lit("::"), kind,
                          F.lit("::" + CACHE_KEY_SALT)))


def external_register_id(record_id) -> Column:
    return F.concat(F.lit("anc_"), record_id)


def plot_label(n) -> Column:
    """Display label 'GP-<1000 + n>' of the n-th synthetic plot."""
    c = F.col(n) if isinstance(n, str) else n
    return F.concat(F.lit("GP-"), (c + 1000).cast("string"))
