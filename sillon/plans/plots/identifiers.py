"""Surrogate plot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sillon.operators.ordering import with_row_number


def surrogate_plot_ids(
    farm: DataFrame,
    order_by: Sequence[str] = ("region", "culture", "date_obs"),
    prefix: str = "PARC-",
    offset: int = 1000,
) -> DataFrame:
    """Assign consecutive keys to farm rows sorted by ``order_by`` then ``id``, starting at ``PARC-1001`` by default."""
    sort_keys = [*order_by, "id"]
    new_id = F.concat(F.lit(prefix), (F.col("row_no") + offset).cast("string"))
    return with_row_number(farm.select(sort_keys), sort_keys, "row_no").select(
        "id", "row_no", new_id.alias("new_parcelle_id")
    )
