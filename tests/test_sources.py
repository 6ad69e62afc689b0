"""Test CSV staging, the table store and scratch space. Edge-case strings are synthetic."""

import csv
import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyhouse import schemas
from tallyhouse.plans.lines import clean_lines
from tallyhouse.session import in_parallel
from tallyhouse.sources.extracts import read_extracts, read_staging, write_staging
from tallyhouse.sources.scratch import scratch_folder, scratch_scope
from tallyhouse.sources.store import TableStore, publish_table
from tests.support import (
    customer,
    delivery,
    extracts,
    make_four_line_extracts,
    material,
    order,
    table,
    values,
)


def write_csv(path, rows, encoding="utf-8"):
    with path.open("w", newline="", encoding=encoding) as file:
        writer = csv.DictWriter(file, list(rows[0]))
        writer.writeheader()
        writer.writerows(rows)


@pytest.mark.parametrize("line_breaks", [True, False])
def test_external_staging_files_are_read_by_header_name(spark, tmp_path, line_breaks):
    reordered_row = dict(
        reversed(order("7", "10.0", payment_terms="N/A", note="extra").items())
    )
    write_csv(tmp_path / "erp_orders.csv", [reordered_row])
    write_csv(
        tmp_path / "erp_customers.csv",
        [customer(customer_name='Alder, "A"')],
        encoding="utf-8-sig",
    )
    write_csv(
        tmp_path / "erp_materials.csv",
        [{"": "row label", "BRAND": "other"} | material()],
    )
    write_csv(tmp_path / "erp_fulfillment.csv", [delivery("007", "10")])
    line = clean_lines(read_staging(spark, str(tmp_path), line_breaks)).first()
    assert (line.sales_document, line.sales_document_item, line.plant, line.brand) == (
        7,
        10,
        "P1",
        "Anvil",
    )
    assert (line.company_code, line.payment_terms, line.customer_name) == (
        "0110",
        None,
        'Alder, "A"',
    )


def test_write_staging_overwrites_and_allows_empty_extracts(spark, tmp_path):
    folder = str(tmp_path / "new" / "staging")
    write_staging(make_four_line_extracts(spark), folder)
    write_staging(extracts(spark, [order()]), folder)
    assert [extract.count() for extract in read_staging(spark, folder)] == [1, 1, 1, 0]


@pytest.mark.parametrize("read", [read_staging, read_extracts])
def test_error_lists_all_missing_extracts(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError, match=".*".join(schemas.EXTRACTS)):
        read(spark, str(tmp_path))


class TestTableStore:
    @pytest.fixture
    def folder(self, spark, tmp_path):
        folder = str(tmp_path / "data" / "with space")
        publish_table(
            spark.range(0, 40, 1, 4).selectExpr("id", "'old' AS state"), folder, "t"
        )
        return folder

    def test_writes_are_not_visible_until_published(self, spark, folder):
        snapshot_df = TableStore(spark, folder).read("t")
        store = TableStore(spark, folder)
        store.append("t", snapshot_df)
        store.write("u", spark.range(1))
        assert list(TableStore(spark, folder).tables) == ["t"]
        assert TableStore(spark, folder).read("t").count() == 40
        store.publish()
        assert (snapshot_df.count(), TableStore(spark, folder).read("t").count()) == (
            40,
            80,
        )

    def test_upsert_rewrites_only_files_with_matching_keys(self, spark, folder):
        store = TableStore(spark, folder)
        files_before = set(store.read("t").inputFiles())
        store.upsert(
            "t", spark.sql("VALUES (3L, 'new'), (99L, 'new') AS t(id, state)"), ["id"]
        )
        assert len(files_before & set(store.read("t").inputFiles())) == 3
        assert values(store.read("t"), "state") == {"old": 39, "new": 2}

    def test_compaction_preserves_rows(self, spark, folder):
        store = TableStore(spark, folder)
        assert store.append("t", store.read("t").filter("id = 3")).count() == 1
        rows_before = values(store.read("t"))
        store.compact("t")
        assert values(store.read("t")) == rows_before
        assert len(store.unused_folders()) == 2

    def test_all_rows_can_be_removed(self, spark, folder):
        store = TableStore(spark, folder)
        store.replace_rows("t", spark.range(40), store.read("t").limit(0))
        assert store.read("t").count() == 0
        assert len(store.unused_folders()) == 1

    def test_second_concurrent_writer_fails_to_publish(self, spark, folder):
        first = TableStore(spark, folder)
        second = TableStore(spark, folder)
        first.write("t", spark.range(1))
        second.write("t", spark.range(2))
        first.publish()
        with pytest.raises(FileExistsError):
            second.publish()
        assert TableStore(spark, folder).read("t").count() == 1


def test_scratch_folders_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    unscoped_dir = Path(scratch_folder(spark, "test"))
    with scratch_scope():
        scoped_dirs = in_parallel(
            spark, lambda label: Path(scratch_folder(spark, label)), ["one", "two"]
        )
        assert all(
            folder.exists() and folder.parent == checkpoint_dir
            for folder in (unscoped_dir, *scoped_dirs)
        )
    assert [folder.exists() for folder in (unscoped_dir, *scoped_dirs)] == [
        True,
        False,
        False,
    ]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(fake_spark, "test")
