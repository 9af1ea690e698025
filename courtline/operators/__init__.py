"""Reusable DataFrame operators: dedup in load order, dense ids, lookups, constraints, schema changes."""

from courtline.operators.constraints import check_constraints
from courtline.operators.dedup import distinct_first, first_per_key
from courtline.operators.evolve import add_columns, drop_columns
from courtline.operators.lookup import attach_ids, new_keys_only
from courtline.operators.ranking import assign_dense_ids
from courtline.operators.union import union_by_name

__all__ = [
    "add_columns",
    "assign_dense_ids",
    "attach_ids",
    "check_constraints",
    "distinct_first",
    "drop_columns",
    "first_per_key",
    "new_keys_only",
    "union_by_name",
]
