"""Match opening and closing markers in an array with stack semantics, at any nesting depth.

A fold with a stack accumulator copies the stack at every step, which takes quadratic time. Instead,
a marker's depth is derived from its rank among markers of the same type, and sorting makes matching
pairs adjacent.

A marker is a struct whose first field is its position ``at``. It also has a ``name`` and a ``step``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidings.functions.binding import let

# Values of ``step``, the change in nesting depth. WHOLE denotes a self-closing marker.
OPENS, WHOLE, CLOSES = 1, 0, -1


def mark(position: Column, name: Column, step: Column) -> Column:
    """Build a marker struct."""
    return F.struct(position.alias("at"), name.alias("name"), step.alias("step"))


def spans(markers: Column) -> Column:
    """Return the opening and self-closing markers in order, each with its ``end`` position.

    A closing marker matches the innermost open marker with the same name, and is ignored if there
    is none. An unclosed marker has a null ``end``.
    """

    def match_markers(items: Column) -> Column:
        self_closing = F.transform(
            _filter_by_step(items, WHOLE), lambda x: x.withField("end", x["at"])
        )
        boundaries = F.filter(items, lambda x: x["step"] != WHOLE)
        merged = F.sort_array(
            F.concat(self_closing, let(_sort_markers(boundaries), _with_end_positions))
        )
        return F.when(
            F.forall(items, lambda x: x["step"] == WHOLE), self_closing
        ).otherwise(merged)

    return let(markers, match_markers)


def outermost_spans(all_spans: Column) -> Column:
    """Return the :func:`spans` that are not nested in another span. Unclosed spans enclose nothing."""

    def filter_outermost(items: Column, ends: Column) -> Column:
        # A span is outermost if the same number of spans have started and ended before it.
        return F.filter(
            items,
            lambda span, index: (index == 0) | (F.get(ends, index - 1) < span["at"]),
        )

    def get_sorted_ends(items: Column) -> Column:
        return F.sort_array(
            F.transform(items, lambda span: F.coalesce(span["end"], span["at"]))
        )

    return let(
        all_spans,
        lambda items: let(
            get_sorted_ends(items), lambda ends: filter_outermost(items, ends)
        ),
    )


def _filter_by_step(markers: Column, step: int) -> Column:
    return F.filter(markers, lambda x: x["step"] == step)


def _sort_markers(markers: Column) -> Column:
    """Sort markers by name, depth and position. Opening and closing markers alternate per name and depth."""
    by_name = F.sort_array(
        F.transform(markers, lambda x: F.struct(x["name"], x.alias("mark")))
    )

    def add_rank(item: Column, rank: Column) -> Column:
        return F.struct(
            item["mark"]["step"].alias("step"),
            rank.alias("rank"),
            item["mark"].alias("mark"),
        )

    def add_level(item: Column, rank_within_step: Column) -> Column:
        balance = 2 * rank_within_step - item["rank"]
        depth = F.when(item["step"] == OPENS, balance).otherwise(-balance - 1)
        return F.struct(
            F.struct(item["mark"]["name"], depth).alias("level"),
            item["mark"].alias("mark"),
        )

    def sort_by_level(ranked: Column) -> Column:
        return F.sort_array(
            F.concat(
                *(
                    F.transform(_filter_by_step(ranked, step), add_level)
                    for step in (OPENS, CLOSES)
                )
            )
        )

    return let(F.transform(by_name, add_rank), sort_by_level)


def _with_end_positions(line: Column) -> Column:
    def add_end_position(item: Column, index: Column) -> Column:
        next_item = F.get(line, index + 1)
        return item["mark"].withField(
            "end", F.when(next_item["level"] == item["level"], next_item["mark"]["at"])
        )

    return _filter_by_step(F.transform(line, add_end_position), OPENS)
