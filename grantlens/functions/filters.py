"""The report filter: nine value lists, four policy-marker themes, a metric and a search phrase.

A filter is tested on one fact row at a time: a row passes when it satisfies
every list, every set theme and the search phrase together. Projects qualify
when one of their rows passes (see ``operators.projects.matching_projects``).

Two forms exist. ``Filter`` is a Python value that compiles to a ``Column``
for one-filter reports. ``struct_predicate`` evaluates a filter held *as data*
in a struct column, so a table of many filters can be applied in one join.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from grantlens.schema import (
    FILTER_LIST_COLUMNS,
    FILTER_LIST_FIELDS,
    FILTER_STRUCT,
    MARKER_THEMES,
    METRICS,
)

# Python attribute names of the list fields, paired with their struct names.
_LIST_ATTRS = {
    "years": "years",
    "donor_countries": "donorCountries",
    "recipient_countries": "recipientCountries",
    "regions": "regions",
    "macro_regions": "macroRegions",
    "organizations": "organizations",
    "sectors": "sectors",
    "subsectors": "subsectors",
    "flow_types": "flowTypes",
}


def _clean_list(values) -> tuple[str, ...]:
    return tuple(v for v in (values or ()) if v)


@dataclass(frozen=True)
class Filter:
    """One report filter. Unset fields filter nothing."""

    years: tuple[str, ...] = ()
    donor_countries: tuple[str, ...] = ()
    recipient_countries: tuple[str, ...] = ()
    regions: tuple[str, ...] = ()
    macro_regions: tuple[str, ...] = ()
    organizations: tuple[str, ...] = ()
    sectors: tuple[str, ...] = ()
    subsectors: tuple[str, ...] = ()
    flow_types: tuple[str, ...] = ()
    climate: bool | None = None
    gender: bool | None = None
    environment: bool | None = None
    nutrition: bool | None = None
    metric: str | None = None
    search_text: str | None = None

    def __post_init__(self):
        for attr in _LIST_ATTRS:
            object.__setattr__(self, attr, tuple(getattr(self, attr) or ()))
        if self.metric is not None and self.metric not in METRICS:
            raise ValueError(f"metric must be one of {METRICS}, got {self.metric!r}")

    # -- construction -------------------------------------------------------
    @classmethod
    def from_struct(cls, value: dict[str, Any] | None) -> "Filter":
        """Build from the filter struct as stored in tables (camelCase names)."""
        if value is None:
            return cls()
        if hasattr(value, "asDict"):
            value = value.asDict(recursive=True)
        markers = value.get("markers") or {}
        if hasattr(markers, "asDict"):
            markers = markers.asDict()
        kwargs = {attr: tuple(v for v in (value.get(name) or ()) if v is not None)
                  for attr, name in _LIST_ATTRS.items()}
        return cls(
            **kwargs,
            climate=markers.get("climate"),
            gender=markers.get("gender"),
            environment=markers.get("environment"),
            nutrition=markers.get("nutrition"),
            metric=value.get("metric"),
            search_text=value.get("searchText"),
        )

    def with_changes(self, **changes) -> "Filter":
        return replace(self, **changes)

    # -- meaning --------------------------------------------------------------
    @property
    def metric_name(self) -> str:
        return "commitments" if self.metric == "commitments" else "disbursements"

    def active_lists(self) -> dict[str, tuple[str, ...]]:
        """Fact column -> values, for lists that hold at least one usable value."""
        out = {}
        for attr, name in _LIST_ATTRS.items():
            values = _clean_list(getattr(self, attr))
            if values:
                out[FILTER_LIST_COLUMNS[name]] = values
        return out

    def markers(self) -> dict[str, bool]:
        return {t: getattr(self, t) for t in MARKER_THEMES if getattr(self, t) is not None}

    def is_unset(self) -> bool:
        """True when no row would be excluded (the metric does not filter)."""
        return not self.active_lists() and not self.markers() and not self.search_text

    def row_predicates(self) -> list[Column]:
        """The filter as separate conjuncts, for use in ``where``.

        Kept apart and free of ``coalesce`` so Catalyst can prune year partitions
        and push the list tests into the Parquet scan. A null result means the
        row does not pass, as everywhere in a ``where`` clause.
        """
        parts: list[Column] = []
        for column, values in self.active_lists().items():
            parts.append(F.col(column).isin(list(values)))
        for theme, wanted in self.markers().items():
            parts.append(theme_test(theme, wanted))
        if self.search_text:
            parts.append(search_test(F.lit(self.search_text)))
        return parts

    def row_predicate(self) -> Column:
        """Column that is true for fact rows passing every part of the filter, else false."""
        out = F.lit(True)
        for p in self.row_predicates():
            out = out & p
        return F.coalesce(out, F.lit(False))

    def to_struct(self) -> Column:
        """This filter as a literal struct column of ``FILTER_STRUCT``."""
        def arr(values):
            return F.array(*[F.lit(v) for v in values]).cast("array<string>")
        return F.struct(
            *[arr(getattr(self, attr)).alias(name) for attr, name in _LIST_ATTRS.items()],
            F.struct(*[F.lit(getattr(self, t)).cast("boolean").alias(t) for t in MARKER_THEMES]
                     ).alias("markers"),
            F.lit(self.metric).cast("string").alias("metric"),
            F.lit(self.search_text).cast("string").alias("searchText"),
        ).cast(FILTER_STRUCT)

    def to_dict(self) -> dict[str, Any]:
        d = {name: list(getattr(self, attr)) for attr, name in _LIST_ATTRS.items()}
        d["markers"] = {t: getattr(self, t) for t in MARKER_THEMES}
        d["metric"] = self.metric
        d["searchText"] = self.search_text
        return d



def theme_test(theme: str, wanted: bool) -> Column:
    """True: some member above 0. False: every member equal to 0. Null reads as 0."""
    members = [F.coalesce(F.col(m), F.lit(0)) for m in MARKER_THEMES[theme]]
    if wanted:
        out = members[0] > 0
        for m in members[1:]:
            out = out | (m > 0)
    else:
        out = members[0] == 0
        for m in members[1:]:
            out = out & (m == 0)
    return out


def theme_state(theme: str) -> Column:
    """'true' when some member is above 0, 'false' when all are 0 or null, else null."""
    return (F.when(theme_test(theme, True), F.lit("true"))
            .when(theme_test(theme, False), F.lit("false")))


def like_pattern(phrase: Column) -> Column:
    """``%phrase%`` for ``ilike``: ``%`` and ``_`` stay wildcards, a backslash is literal."""
    return F.concat(F.lit("%"), F.replace(phrase, F.lit("\\"), F.lit("\\\\")), F.lit("%"))


SEARCH_COLUMNS = [
    "organization_name", "grant_recipient_project_title", "project_description",
    "channel_reported_name",
]


def search_test(phrase: Column) -> Column:
    """Case-insensitive phrase match in any of the four searchable text columns."""
    pattern = like_pattern(phrase)
    out = None
    for c in SEARCH_COLUMNS:
        t = F.coalesce(F.ilike(F.col(c), pattern), F.lit(False))
        out = t if out is None else (out | t)
    return out


# -- filters held as data ------------------------------------------------------

def normalised_struct(f: Column) -> Column:
    """The parts of a filter struct that decide which rows match, in canonical form.

    Lists lose null and '' items and are sorted without repeats; a null or empty
    search phrase becomes null; the metric is dropped because it does not filter.
    Equal results mean equal row sets, so this is the key for de-duplicating filters.
    """
    lists = [
        F.array_sort(F.array_distinct(F.filter(
            F.coalesce(f[name], F.array().cast("array<string>")),
            lambda x: x.isNotNull() & (x != F.lit("")),
        ))).alias(name)
        for name in FILTER_LIST_FIELDS
    ]
    markers = [f["markers"][t].alias(t) for t in MARKER_THEMES]
    search = F.when(f["searchText"] != "", f["searchText"])
    return F.struct(*lists, *markers, search.alias("searchText"))


def field_tests(nf: Column, phrase_found: Column | None = None) -> dict[str, Column]:
    """For each field of a normalised filter struct, whether a row passes it (true if it is unset).

    ``phrase_found`` replaces the search test when the caller has already
    worked out whether the row contains the filter's phrase.
    """
    tests = {}
    for name in FILTER_LIST_FIELDS:
        tests[name] = (F.size(nf[name]) == 0) | F.coalesce(
            F.array_contains(nf[name], F.col(FILTER_LIST_COLUMNS[name])), F.lit(False))
    for theme in MARKER_THEMES:
        wanted = nf[theme]
        tests[theme] = (wanted.isNull() | (wanted & theme_test(theme, True))
                        | (~wanted & theme_test(theme, False)))
    found = search_test(nf["searchText"]) if phrase_found is None else phrase_found
    tests["searchText"] = nf["searchText"].isNull() | found
    return tests


def struct_predicate(nf: Column, phrase_found: Column | None = None) -> Column:
    """Row test for a normalised filter struct: every test of ``field_tests`` passes."""
    return reduce(Column.__and__, field_tests(nf, phrase_found).values())


def set_fields(nf: Column) -> Column:
    """Names of the fields that a normalised filter struct sets."""
    is_set = {name: F.size(nf[name]) > 0 for name in FILTER_LIST_FIELDS}
    is_set |= {name: nf[name].isNotNull() for name in [*MARKER_THEMES, "searchText"]}
    return F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in is_set.items()]))


def metric_of(f: Column) -> Column:
    """'commitments' when the struct asks for it, else 'disbursements'."""
    return F.when(f["metric"] == "commitments", F.lit("commitments")).otherwise(
        F.lit("disbursements"))

