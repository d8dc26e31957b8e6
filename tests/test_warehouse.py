"""All models published by name equal the models computed directly."""

from __future__ import annotations

from skyledger.plans.inputs import Staged, star_from_folder
from skyledger.plans.warehouse import TABLE_MODELS, publish_warehouse_layers
from tests.fixtures import edge_tables, write_tables


def _rows(df):
    return sorted(map(str, df.drop("transformed_at").collect()))


def test_models_are_published_in_their_layers(spark, scratch):
    folder = write_tables(edge_tables(spark), f"{scratch}/raw")
    report = publish_warehouse_layers(spark, folder, f"{scratch}/warehouse").collect()
    counts = {r.model_name: r.row_count for r in report}
    assert len(report) == 14 and {(r.schema_name, r.materialized) for r in report} == {("staging", "view"), ("intermediate", "table"), ("marts", "table")}
    assert counts["stg_orders"] == counts["fct_orders"] == 8 and counts["dim_aircraft"] == 5

    star, other = star_from_folder(spark, folder), spark.newSession()
    models = {f"staging.{name}": df for name, df in star.staged.by_table_name().items()}
    models |= {f"{layer}.{name}": getattr(star, name) for layer, names in TABLE_MODELS.items() for name in names}
    assert len(models) == 14 and set(Staged.TABLE_NAMES.values()) <= set(counts)
    for name, model in models.items():
        assert other.table(name).columns == model.columns
        assert _rows(other.table(name)) == _rows(model), name

    again = publish_warehouse_layers(spark, folder, f"{scratch}/warehouse").collect()
    assert sorted(again) == sorted(report)
