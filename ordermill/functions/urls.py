"""Web addresses as column expressions: reference resolution (RFC 3986, section 5.2) and normal form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PARTS = {
    "scheme": r"^([A-Za-z][A-Za-z0-9+.-]*:)",
    "authority": r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)",
    "path": r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)",
    "query": r"^[^?#]*(\?[^#]*)",
}


def split_url(url: Column) -> Column:
    """Scheme, authority, path and query with their delimiters; empty where they are not given."""
    return F.struct(*[F.regexp_extract(url, pattern, 1).alias(name) for name, pattern in _PARTS.items()])


def without_dot_segments(path: Column) -> Column:
    """A path that begins with a slash, with its ``.`` and ``..`` segments carried out."""
    def follow(done: Column, segment: Column) -> Column:
        up = F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))
        return F.when(segment == "..", up).when(segment == ".", done).otherwise(F.array_append(done, segment))

    segments = F.split(path, "/", -1)
    kept = F.aggregate(F.slice(segments, 2, F.size(segments)), F.array().cast("array<string>"), follow)
    # A last segment of dots names the folder itself.
    folder = path.rlike(r"/\.\.?$") & (F.size(kept) > 0)
    resolved = F.concat(F.lit("/"), F.array_join(kept, "/"), F.when(folder, F.lit("/")).otherwise(F.lit("")))
    return F.when(path.startswith("/") & path.contains("/."), resolved).otherwise(path)


def resolve_url(reference: Column, base: Column) -> Column:
    """The target of ``reference`` on the page ``base``, without a fragment, split as by `split_url`."""
    ref, page = split_url(reference), split_url(base)
    own_scheme, own_authority = ref["scheme"] != "", ref["authority"] != ""
    folder = F.when((page["authority"] != "") & (page["path"] == ""), F.lit("/")).otherwise(
        F.regexp_extract(page["path"], r"^(.*/)", 1))
    path = (F.when(own_scheme | own_authority | ref["path"].startswith("/"), ref["path"])
            .when(ref["path"] == "", page["path"]).otherwise(F.concat(folder, ref["path"])))
    inherits = ~own_scheme & ~own_authority
    return F.struct(
        F.when(own_scheme, ref["scheme"]).otherwise(page["scheme"]).alias("scheme"),
        F.when(inherits, page["authority"]).otherwise(ref["authority"]).alias("authority"),
        # An empty reference means the page itself, whose path is taken as it is.
        F.when(inherits & (ref["path"] == ""), path).otherwise(without_dot_segments(path)).alias("path"),
        F.when(inherits & (ref["path"] == "") & (ref["query"] == ""), page["query"]).otherwise(ref["query"]).alias("query"))


def web_address(parts: Column) -> Column:
    """``url`` and ``host`` of an http or https address split as by `split_url`; null for any other.

    Scheme and host are in lower case and an empty path is a slash. ``host`` has no port.
    """
    user = F.regexp_extract(parts["authority"], r"^//([^@]*@)?", 1)
    host = F.lower(F.regexp_extract(parts["authority"], r"^//(?:[^@]*@)?(\[[^\]]*\]|[^:]*)", 1))
    port = F.regexp_extract(parts["authority"], r"^//(?:[^@]*@)?(?:\[[^\]]*\]|[^:]*)(.*)$", 1)
    path = F.when(parts["path"] == "", F.lit("/")).otherwise(parts["path"])
    scheme = F.lower(parts["scheme"])
    return F.when(scheme.isin("http:", "https:") & (host != ""), F.struct(
        F.concat(scheme, F.lit("//"), user, host, port, path, parts["query"]).alias("url"), host.alias("host")))
