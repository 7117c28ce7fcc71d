"""Jobs that must follow the files as they are now: stored types, and rows added later."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from starmart import schema as S
from starmart.plans import jobs
from starmart.session import shared_folder
from starmart.sources import read_table


def test_cells_that_do_not_fit_their_declared_type_are_reported(spark, tiny):
    folder = f"{shared_folder(spark)}/raw-{uuid.uuid4().hex}"
    changed = {
        "fact_inventory": {"quantity_on_hand": F.when(F.col("inventory_id") == F.lit(1), 3_000_000_000).otherwise(F.lit(5).cast("long"))},
        "dim_products": {"unit_cost": F.when(F.col("product_id") == 3000000, F.lit("1.2345")).otherwise("1.5").cast("decimal(12,4)")},
        "dim_dates": {"date_id": F.when(F.col("date_id") == "2025-01-01", "2025-13-01").otherwise(F.col("date_id").cast("string"))},
    }
    for name in S.TABLES:
        table = read_table(spark, tiny, name)
        if name == "fact_inventory":
            table = table.limit(3).withColumn("inventory_id", F.monotonically_increasing_id() + 1)
        table.withColumns(changed.get(name, {})).write.parquet(f"{folder}/{name}.parquet")
    found = jobs.type_violations(spark, folder).where("column_name in ('quantity_on_hand', 'unit_cost', 'date_id')").collect()
    assert sorted((r.table_name, r.column_name, r.value) for r in found) == [
        ("dim_dates", "date_id", "2025-13-01"), ("dim_products", "unit_cost", "1.2345"), ("fact_inventory", "quantity_on_hand", "3000000000")]
