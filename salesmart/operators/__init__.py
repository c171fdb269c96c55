"""Reusable DataFrame operators: order normalisation, numbering, ranking and lookups."""

from salesmart.operators.geography import address_geography, attach_geography
from salesmart.operators.history import cost_at, distinct_versions, versions_in_force, with_cost_versions
from salesmart.operators.numbering import cumulative_sum, rank_within, surrogate_keys
from salesmart.operators.orders import distinct_lines, first_seen, latest_revisions
from salesmart.operators.patterns import align_versions, point_in_time_lookup, rank_groups, share_of_total
from salesmart.operators.ranking import top_n_per_group

__all__ = [
    "address_geography", "align_versions", "attach_geography", "point_in_time_lookup", "rank_groups",
    "share_of_total", "cumulative_sum", "rank_within", "distinct_lines", "distinct_versions",
    "cost_at", "first_seen", "latest_revisions", "surrogate_keys",
    "top_n_per_group", "versions_in_force", "with_cost_versions",
]
