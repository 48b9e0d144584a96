import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tabfit.operators.catalog import CatalogStore, current_catalog
from tabfit.plans import catalogue_model as cm
from tabfit.sources.tables import LANDINGS
from tabfit.streaming import jobs


@pytest.fixture(scope="module")
def arriving(odd, tmp_path_factory):
    """The odd landings split into six files by arrival order, delivered in two rounds."""
    table = pq.read_table(f"{odd}/landings.parquet").sort_by("received_at")
    folder = tmp_path_factory.mktemp("arrivals")
    n = table.num_rows
    parts = [table.slice(i * n // 6, (i + 1) * n // 6 - i * n // 6) for i in range(6)]
    return folder, parts


def _deliver(folder, parts, idx):
    for i in idx:
        pq.write_table(parts[i], folder / f"part-{i:02d}.parquet")


def test_clean_append_and_merge_survive_restart(spark, odd, arriving, tmp_path):
    folder, parts = arriving
    _deliver(folder, parts, [0, 1, 2])
    store = CatalogStore(spark, str(tmp_path / "catalog"))
    for _ in range(2):  # second pass: a restart with nothing new
        stream = jobs.folder_stream(spark, str(folder), LANDINGS, max_files=1)
        jobs.clean_append(stream, str(tmp_path / "clean"), str(tmp_path / "quarantine"), str(tmp_path / "cp"))
        jobs.catalog_merge(jobs.folder_stream(spark, str(folder), LANDINGS, max_files=2), store, str(tmp_path / "cp_cat"))
    _deliver(folder, parts, [3, 4, 5])
    stream = jobs.folder_stream(spark, str(folder), LANDINGS, max_files=1)
    jobs.clean_append(stream, str(tmp_path / "clean"), str(tmp_path / "quarantine"), str(tmp_path / "cp"))
    jobs.catalog_merge(jobs.folder_stream(spark, str(folder), LANDINGS, max_files=2), store, str(tmp_path / "cp_cat"))

    got = spark.read.parquet(str(tmp_path / "clean"))
    want = cm.clean_observations(spark, odd)
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    rejected = spark.read.parquet(str(tmp_path / "quarantine")).count()
    assert rejected + got.count() == spark.read.parquet(f"{odd}/landings.parquet").count()

    batch = current_catalog(spark.read.parquet(f"{odd}/landings.parquet"))
    streamed = store.view()
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch.select(*streamed.columns)).count() == 0


def test_model_updates_equal_batch_fits(spark, odd, tmp_path):
    from tabfit.plans import model_variants

    folder = tmp_path / "in"
    folder.mkdir()
    table = pq.read_table(f"{odd}/landings.parquet")
    n = table.num_rows
    for i in range(3):
        pq.write_table(table.slice(i * n // 3, (i + 1) * n // 3 - i * n // 3), folder / f"p{i}.parquet")
    jobs.model_updates(jobs.folder_stream(spark, str(folder), LANDINGS, max_files=1), str(tmp_path / "models"), str(tmp_path / "cp"))
    streamed = jobs.latest_models(spark, str(tmp_path / "models")).toPandas().set_index("upload_id").sort_index()
    batch = model_variants.per_upload_metrics(spark, odd).where("status = 'ok'").toPandas().set_index("upload_id").sort_index()
    assert list(streamed.index) == list(batch.index)
    assert (streamed.train_rows == batch.train_rows).all()
