"""Tests for importing CSV exports from a SQL warehouse. All records, including invalid ones, are synthetic."""

import pytest

from ordermill.plans.load import load_warehouse
from ordermill.plans.takeover import (
    EXPORT_SCHEMAS,
    compute_import_control_totals,
    import_history,
)
from ordermill.warehouse.store import Warehouse
from tests.samples import make_decoded_email, order_docs, write_files
from tests.support import get_file_mtimes, collect_sorted_rows

CSV_RECORDS = {
    "dealer": 'KH-00001,"",10000001,,77',
    "province": "",
    "product": "P1,Xe,1,,Chiếc,true\nP2,Lốp,2,,Chiếc,true",
    "product_line": "1,Đua,GONE\n2,Phụ,G",
    "product_group": "G,Phụ tùng",
    "sales_order": "5,BH26.9001,,,2026-03-01,KH-00001,1.00,1,1,2026,1,3",
    "order_line": "10,5,BH26.9001,P1,1,7,7\n11,5,BH26.9001,P2,1,9,9\n12,404,BH26.0404,P1,1,1,1",
    "email_log": "3,m,,2026-03-01T07:00:00+07:00,,,OK,,",
}


def exports(folder, **overrides: str | None) -> str:
    tables = {
        name: records
        for name, records in (CSV_RECORDS | overrides).items()
        if records is not None
    }
    csv_files = {
        f"{name}.csv": f"{','.join(EXPORT_SCHEMAS[name])}\n{records}"
        for name, records in tables.items()
    }
    return write_files(
        folder, {path: text.encode() for path, text in csv_files.items()}
    )


def test_import_preserves_values_and_supports_incremental_loads(spark, tmp_path):
    export_dir = exports(tmp_path / "old [2026]")
    root = str(tmp_path / "new")
    warehouse = import_history(spark, export_dir, root)
    assert collect_sorted_rows(warehouse.read("dealer")) == [
        ("KH-00001", "", "10000001", None, 77)
    ]
    assert collect_sorted_rows(compute_import_control_totals(warehouse)) == [
        ("dealer", None, None, 1, 1, None),
        ("email_log", None, None, 1, 5, None),
        ("fact_sales", "G", "Phụ tùng", 1, 3, 9),
        ("fact_sales", None, None, 1, 5, 7),
        ("order_line", None, None, 3, 0, 17),
        ("product", None, None, 2, 2, None),
        ("product_group", None, None, 1, 0, None),
        ("product_line", None, None, 2, 0, None),
        ("province", None, None, 0, 0, None),
        ("sales_order", None, None, 1, 2, 1),
    ]
    mtimes_before = get_file_mtimes(root)
    import_history(spark, export_dir, root)
    assert get_file_mtimes(root) == mtimes_before

    load_warehouse(warehouse, order_docs(spark, make_decoded_email("a")))
    facts = collect_sorted_rows(
        warehouse.read("fact_sales"), "line_id order_id group_code"
    )
    assert facts == [(10, 5, None), (11, 5, "G"), (13, 6, None)]


@pytest.mark.parametrize("step", ["index_keys", "replace", "open_for_writing"])
def test_interrupted_import_blocks_loads_and_completes_on_retry(
    spark, tmp_path, monkeypatch, step
):
    export_dir = exports(tmp_path / "old")
    root = str(tmp_path / "new")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Warehouse, step, lambda *_: 1 / 0)
        import_history(spark, export_dir, root)
    assert not Warehouse(spark, root).is_writable()
    warehouse = import_history(spark, export_dir, root)
    row_counts = [
        warehouse.read(name).count()
        for name in ("dealer", "product_group", "order_line", "fact_sales")
    ]
    assert warehouse.is_writable() and row_counts == [1, 1, 3, 2]


def test_import_does_not_overwrite_existing_warehouse(spark, warehouse, tmp_path):
    with pytest.raises(FileExistsError, match="already holds dealer"):
        import_history(spark, exports(tmp_path / "old"), warehouse.root.path)


@pytest.mark.parametrize(
    ("changed", "complaint"),
    [
        ({"product_group": None}, "no export of product_group"),
        ({"province": "one,Hà Mây,Bắc"}, "province.csv"),
        ({"province": ",Hà Mây,Bắc"}, "Bad province_id"),
        ({"product_group": "G,a\nG,b"}, "group_code 'G' more than once"),
    ],
)
def test_invalid_export_fails_import_before_any_write(
    spark, tmp_path, changed, complaint
):
    with pytest.raises(Exception, match=complaint):
        import_history(
            spark, exports(tmp_path / "old", **changed), str(tmp_path / "new")
        )
    assert not (tmp_path / "new").exists()
