"""Community location lookups. These are expressions over the community id, so grouping by them needs no join."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.domain import COMMUNITY_IDS, REGIONS


def region_of(community_id: Column) -> Column:
    """Return the community's region, or null for an unknown id."""
    return F.coalesce(
        *(
            F.when(community_id.isin(*region.communities), region.name)
            for region in REGIONS
        )
    )


def state_of(community_id: Column) -> Column:
    """Return the community's state, or null for an unknown id."""
    return F.coalesce(
        *(
            F.when(community_id.isin(*region.communities), region.state)
            for region in REGIONS
        )
    )


def community_bit(community_id: Column) -> Column:
    """Return the community's unique bit flag, so `bit_or` can aggregate a set of communities into a bitmask."""
    position = F.nullifzero(F.array_position(F.lit(list(COMMUNITY_IDS)), community_id))
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))
