"""Extracting titles and link targets from stored HTML pages.

Regular-expression extraction with built-in functions, so the pages are
processed inside the JVM, one row at a time, in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crankset.functions.columns import trim_space

# Text of the first <title> element (tags in any case, across lines).
TITLE_PATTERN = r"(?is)<title>(.*?)</title>"
# The quoted href of an <a> tag.  Attributes before it are read one by one, so that
# neither data-href nor an href inside another value counts.
HREF_PATTERN = r"""(?is)<a(?:\s+(?!href\s*=)[^\s=>"']+(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s>"']+))?)*+\s+href\s*=\s*("[^"]*"|'[^']*')"""


def page_title(html: str = "html"):
    col = F.col(html)
    found = col.rlike(TITLE_PATTERN)
    return F.when(found, trim_space(F.regexp_extract(col, TITLE_PATTERN, 1)))


def page_links(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """One row per (page, link position); pages without links give position 0
    and a null link.  Links are taken verbatim, in document order."""
    quoted = F.regexp_extract_all(F.col(html), F.lit(HREF_PATTERN), F.lit(1))
    links = F.transform(quoted, lambda q: F.substring(q, 2, F.length(q) - 2))
    exploded = pages.select(key, page_title(html).alias("title"),
                                    F.posexplode_outer(links).alias("pos", "link"))
    return exploded.select(key, F.coalesce(F.col("pos") + 1, F.lit(0)).cast("int")
                           .alias("position"), "title", "link")
