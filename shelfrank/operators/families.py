"""Part number families: groups of part numbers connected through shared cleaned keys."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfrank.functions.conditions import KEY_NOT_EMPTY
from shelfrank.operators.columns import aggregate, union_by_name, select_columns
from shelfrank.operators.graphs import connected_components
from shelfrank.operators.joins import join_lookup
from shelfrank.storage.scratch import stage


def families(listings: DataFrame) -> DataFrame:
    """Return one row per ``pn`` with its ``family_pn`` (the family's smallest member) and ``family_size``.

    Avoids a pairwise self-join on the cleaned key. Each ``pn`` is assigned to its smallest cleaned
    key, and only the few with multiple keys add edges, from each other key to the smallest one.
    The iterative connected components step therefore runs on a small fraction of the catalog.
    """
    pn_keys = stage(
        select_columns(
            listings.filter(KEY_NOT_EMPTY), "pn", high="nullif(pn_clean, '')"
        ).distinct()
    )
    min_keys = stage(aggregate(pn_keys, ["pn"], {"low": "min(high)"}))
    edges = (
        join_lookup(pn_keys, min_keys, ["pn"], "inner")
        .filter("high > low")
        .select("high", "low")
    )
    roots = select_columns(connected_components(edges), low="high", root="low")

    members = stage(
        select_columns(
            join_lookup(min_keys.filter("low IS NOT NULL"), roots, ["low"]),
            "pn",
            root="nvl(root, low)",
        )
    )
    family_stats = aggregate(
        members, ["root"], {"family_pn": "min(pn)", "family_size": "count(*)"}
    )
    singletons = select_columns(
        min_keys.filter("low IS NULL"), "pn", family_pn="pn", family_size="1L"
    )
    return union_by_name(
        [singletons, join_lookup(members, family_stats, ["root"], "inner").drop("root")]
    )
