"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() treats as white space: ASCII tab, line feed,
# vertical tab, form feed, carriage return, the four ASCII separators, space,
# next line, no-break space, and the Unicode space separators and line/paragraph
# separators.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(col: Column | str) -> Column:
    """Trim white space on both ends, the way change lines are trimmed before parsing."""
    text = F.col(col) if isinstance(col, str) else col
    # Trimming looks at every character; most lines are JSON objects with nothing around them.
    return F.when(text.startswith("{") & text.endswith("}"), text).otherwise(F.btrim(text, F.lit(WHITESPACE)))


def table_from_topic(topic: Column | str) -> Column:
    """Table name of a topic: the text after its last dot."""
    return F.substring_index(F.col(topic) if isinstance(topic, str) else topic, ".", -1)
