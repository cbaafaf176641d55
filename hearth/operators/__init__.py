"""General panel-data operators; they take column names and know nothing about housing."""

from hearth.operators.asof import asof_nearest
from hearth.operators.dedup import dominant_mapping, keep_first, latest_per_period
from hearth.operators.grid import complete_grid, grid_cells, missing_cells
from hearth.operators.growth import row_lag_growth
from hearth.operators.impute import carry_attributes, group_means, impute_hierarchical
from hearth.operators.joins import broadcast_lookup
from hearth.operators.ranking import share_of_total, top_k_per_group

__all__ = [
    "asof_nearest", "broadcast_lookup", "carry_attributes", "complete_grid", "dominant_mapping", "grid_cells",
    "group_means", "impute_hierarchical", "keep_first", "latest_per_period",
    "missing_cells", "row_lag_growth", "share_of_total", "top_k_per_group",
]
