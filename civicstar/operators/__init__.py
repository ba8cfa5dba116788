"""DataFrame-to-DataFrame operators, generic over column names."""

from civicstar.operators.aggregates import extreme_group, sum_by
from civicstar.operators.dedup import duplicate_audit, keep_first
from civicstar.operators.dimensions import (
    assign_ids,
    lowest_ids,
    members,
    missing_members,
    new_members,
    resolve,
)
from civicstar.operators.inference import infer_types, inferred_types
from civicstar.operators.joins import anti_join, hot_keys, join_with_suffixes, semi_join
from civicstar.operators.numbering import sequential_ids
from civicstar.operators.quality import (
    drop_sparse_columns,
    non_null_counts,
    null_profile,
    pruning_audit,
    sparse_columns,
)
from civicstar.operators.sets import consolidate, union_by_name

__all__ = [
    "anti_join",
    "assign_ids",
    "consolidate",
    "drop_sparse_columns",
    "duplicate_audit",
    "extreme_group",
    "hot_keys",
    "infer_types",
    "inferred_types",
    "join_with_suffixes",
    "keep_first",
    "lowest_ids",
    "members",
    "missing_members",
    "new_members",
    "non_null_counts",
    "null_profile",
    "pruning_audit",
    "resolve",
    "semi_join",
    "sequential_ids",
    "sparse_columns",
    "sum_by",
    "union_by_name",
]
