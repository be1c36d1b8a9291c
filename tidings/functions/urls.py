"""Resolve and validate URLs found in feeds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidings.functions import nesting
from tidings.functions.binding import let

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:"
_ORIGIN = rf"{_SCHEME}//[^/?#]*+"


def _extract_component(address: Column, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract(address, pattern, group)


def _remove_dot_segments(path: Column) -> Column:
    """Resolve "." and ".." segments in an absolute path. Each ".." removes the preceding segment."""

    def to_marker(segment: Column, index: Column) -> Column:
        return nesting.mark(
            index,
            F.lit(""),
            F.when(segment == "..", nesting.CLOSES).otherwise(nesting.OPENS),
        )

    def get_remaining_segments(segments: Column) -> Column:
        unclosed = F.filter(
            nesting.spans(F.transform(segments, to_marker)),
            lambda span: span["end"].isNull(),
        )
        return F.transform(unclosed, lambda span: segments[span["at"]])

    padded_path = F.regexp_replace(path, r"(/\.\.?)\z", "$1/")
    path_segments = F.array_remove(F.split(F.substr(padded_path, F.lit(2)), "/"), ".")
    return F.concat(
        F.lit("/"), F.array_join(let(path_segments, get_remaining_segments), "/")
    )


def resolve_url(base: Column, address: Column) -> Column:
    """Resolve ``address`` against the ``base`` URL, following section 5.2 of RFC 3986."""

    def to_absolute(relative: Column) -> Column:
        base_dir = _extract_component(base, rf"{_ORIGIN}([^?#]*)/", 1)
        path, suffix = _extract_component(relative, r"^[^?#]*"), _extract_component(
            relative, r"(?s)[?#].*"
        )
        merged_path = F.when(path.startswith("/"), path).otherwise(
            F.concat(base_dir, F.lit("/"), path)
        )
        return (
            F.when(relative.rlike(_SCHEME) | ~base.rlike(_ORIGIN), relative)
            .when(
                relative.startswith("//"),
                F.concat(_extract_component(base, _SCHEME), relative),
            )
            .when(
                relative.startswith("?"),
                F.concat(_extract_component(base, r"^[^?#]*"), relative),
            )
            .when(path == "", F.concat(_extract_component(base, r"^[^#]*"), relative))
            .otherwise(
                F.concat(
                    _extract_component(base, _ORIGIN),
                    _remove_dot_segments(merged_path),
                    suffix,
                )
            )
        )

    return let(address, to_absolute)


def resolve_web_url(base: Column, address: Column) -> Column:
    """Resolve an HTTP(S) or mailto URL. Return null for other schemes, such as ``javascript:``."""
    resolved = resolve_url(base, F.trim(F.regexp_replace(address, r"[\x00-\x1f]", "")))
    return let(
        resolved, lambda url: F.when(url.rlike(r"(?i)^(?:https?://|mailto:)"), url)
    )
