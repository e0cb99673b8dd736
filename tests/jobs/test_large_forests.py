"""Test that jobs which only score a holdout set do not materialise large forests."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from fitloom.models import forests
from fitloom.plans.catalog import get_all_jobs
from fitloom.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """Write synthetic house and wine tables in which each label depends on a single feature."""
    tables_dir = tmp_path_factory.mktemp("tables")
    overrides_by_table = {
        "houses": {
            "house_id": "id",
            "dataset": "'train'",
            "sale_price": "1e4 * lot_area",
        },
        "wine_samples": {
            "sample_id": "id",
            "wine_style": "if(alcohol > 1, 'red', 'white')",
            "quality": "bigint(alcohol)",
        },
    }
    for table, overrides in overrides_by_table.items():
        schema = StructType.fromDDL(SCHEMAS[table])
        noise = {
            f.name: F.pmod(F.hash("id", F.lit(f.name)), 4).cast(f.dataType)
            for f in schema
        }
        df = spark.range(0, 300, numPartitions=1).withColumns(noise)
        df = df.withColumns(
            {name: F.expr(sql_expr) for name, sql_expr in overrides.items()}
        )
        df.drop("id").write.parquet(f"{tables_dir}/{table}.parquet")
    return str(tables_dir)


@pytest.fixture
def run(spark, data_dir, monkeypatch):
    """Return a job runner that treats every forest as large and fails if one is materialised."""
    monkeypatch.setattr(forests, "SUBTREE_ROWS", 100)
    monkeypatch.setattr(forests, "grow_trees", None)
    return lambda name: get_all_jobs()[name](spark, data_dir, max_depth=5).toPandas()


def test_cross_validation_predicts_without_materialising_trees(run):
    samples = run("wine_model_cross_validation")
    assert sorted(samples.sample_id) == list(range(300))
    assert (samples.forest_prediction - samples.quality).abs().mean() < 0.6
