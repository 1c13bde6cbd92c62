"""Identity rules of the log: sentinel values, reader and book IDs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that mean "missing" in the uid, appudid and gid fields.  They are
# compared as exact text: ' 0', '00' and '-1 ' are ordinary IDs.
SENTINELS = ("", "0", "-1")

# Prefix that turns a book ID (gid) into an item key.
ITEM_PREFIX = "i_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable(c: Column | str) -> Column:
    """True when ``c`` holds a real ID: not null and not a sentinel."""
    c = _col(c)
    return c.isNotNull() & ~c.isin(*SENTINELS)


def reader_id(uid: Column | str, appudid: Column | str) -> Column:
    """The registered user ID, else the device ID, else null.

    Both IDs share one namespace and are never linked to each other; case and
    spaces are significant.
    """
    uid, appudid = _col(uid), _col(appudid)
    return F.when(usable(uid), uid).when(usable(appudid), appudid)


def item_key(gid: Column | str, prefix: str = ITEM_PREFIX) -> Column:
    """``prefix + gid`` for a usable book ID, else null; no trimming."""
    gid = _col(gid)
    return F.when(usable(gid), F.concat(F.lit(prefix), gid))
