"""Raw CSV and XLSX files read as a landing zone, gated and loaded.

Every file below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from dockyard.plans.curate import gated, listing_plan
from dockyard.sources.files import ScannedZone
from dockyard.sources.xlsx import _render_number, read_workbook
from dockyard.specs import ORDERS, PRODUCTS
from tests.workbooks import write_workbook


def _serial(day: dt.date) -> int:
    return (day - dt.date(1899, 12, 30)).days


@pytest.fixture(scope="module")
def landing():
    root = tempfile.mkdtemp(prefix="dockyard-landing-")
    b = os.path.join(root, "shop-bucket")

    def put(key, data: bytes):
        path = os.path.join(b, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(data)
        return path

    put("raw/products/ok.csv", b'product_id,department_id,department,product_name\n'
                               b'101,1,produce,"apples, red ""gala"""\n,2,dairy,no key\n102,,dairy,\n101,1,produce,apples v2\n')
    put("raw/products/mixed.csv", b"PRODUCT_NAME,Department,Product_ID,aisle,Department_Id\nmilk,dairy,201,7,2\n")
    put("raw/products/zero.csv", b"")
    put("raw/products/short.csv", b"product_id,department_id,product_name\n1,2,x\n")
    put("raw/orders/corrupt.xlsx", b"this is not a zip")
    put("raw/order-items/a.XLSX", b"irrelevant")
    header = ["order_num", "order_id", "user_id", "order_timestamp", "total_amount", "date"]
    path = os.path.join(b, "raw/orders/two_sheets.xlsx")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    write_workbook(path, [
        ("Sheet1", [header, [1, "9001", "u1", "2025-04-01 10:00:00", 10.5, ("date", _serial(dt.date(2025, 4, 1)))],
                    [2, "9002", "u2", "2025-04-02 11:00:00", 20, "2025-04-02"]]),
        ("Sheet2", [header[:4] + ["date"], [3, "9001", "u1", "2025-04-03 12:00:00", "2025-04-03"],
                    [4, None, "u9", "n/a", "2025-04-04"]]),
    ], inline=False)
    write_workbook(os.path.join(b, "raw/orders/inline.xlsx"), [("S", [header, [5, "9003", "u3", None, 1.25, None]])],
                   inline=True)
    return root


def test_workbook_decoding(landing):
    with open(os.path.join(landing, "shop-bucket/raw/orders/two_sheets.xlsx"), "rb") as f:
        rows = list(read_workbook(f.read()))
    assert rows[1] == (0, "Sheet1", 1, ["1", "9001", "u1", "2025-04-01 10:00:00", "10.5", "2025-04-01"])
    assert rows[2][3][4] == "20"
    assert rows[4] == (1, "Sheet2", 1, ["3", "9001", "u1", "2025-04-03 12:00:00", "2025-04-03"])
    assert rows[5][3][1] is None


def test_scanned_zone_gate_and_loads(spark, landing):
    z = ScannedZone(spark, landing)
    verdicts = {r.object_key: r.verdict for r in gated(z).collect()}
    assert verdicts == {
        "raw/products/ok.csv": "valid",
        "raw/products/mixed.csv": "valid",
        "raw/products/zero.csv": "processing_error",
        "raw/products/short.csv": "invalid_schema",
        "raw/orders/corrupt.xlsx": "processing_error",
        "raw/order-items/a.XLSX": "unsupported_format",
        "raw/orders/two_sheets.xlsx": "valid",
        "raw/orders/inline.xlsx": "valid",
    }
    products = {r.product_id: r for r in listing_plan(z, PRODUCTS).table().collect()}
    assert products["201"].department_id == "2" and products["201"].product_name == "milk"
    assert products["102"].department_id is None
    assert None not in products
    orders = {r.order_id: r for r in listing_plan(z, ORDERS).table().collect()}
    assert set(orders) == {"9001", "9002", "9003"}
    assert orders["9001"].order_num == 3 and orders["9001"].total_amount is None
    assert orders["9001"].date == dt.date(2025, 4, 3)
    assert orders["9002"].total_amount == 20.0
    assert orders["9003"].total_amount == 1.25 and orders["9003"].date is None
    rejects = listing_plan(z, ORDERS).rejects().collect()
    assert len(rejects) == 1 and rejects[0].rejection_reason == "order_id is null"


def test_header_probe_reads_heads_only(spark, landing):
    from dockyard.sources.files import list_objects, probe_file_headers

    listed = list_objects(spark, landing)
    probed = {}
    for r in probe_file_headers(spark, listed).join(listed.select("file_id", "object_key"), "file_id").collect():
        probed.setdefault(r.object_key, []).append((r.sheet_index, r.header_cells, r.error is not None))
    assert probed["raw/products/mixed.csv"] == [(0, ["PRODUCT_NAME", "Department", "Product_ID", "aisle", "Department_Id"], False)]
    assert probed["raw/products/zero.csv"] == [(None, None, True)]
    assert probed["raw/orders/corrupt.xlsx"] == [(None, None, True)]
    assert sorted(probed["raw/orders/two_sheets.xlsx"])[1][1] == ["order_num", "order_id", "user_id", "order_timestamp", "date"]


def test_dates_follow_their_cell_format():
    midnight = dt.datetime(1899, 12, 30)
    assert _render_number("45748", True, midnight) == "2025-04-01 00:00:00"
    assert _render_number("45748.4999999", False, midnight) == "2025-04-01"
    assert [_render_number(text, None, midnight) for text in ("7.0", "0.00001", "52.10")] == ["7", "0.00001", "52.1"]


def test_phonetic_hints_are_no_part_of_a_text():
    from xml.etree import ElementTree as ET

    from dockyard.sources.xlsx import NS, _text

    parts = "<t>東京</t><rPh sb='0' eb='2'><t>トウキョウ</t></rPh>", "<r><rPr/><t>東</t></r><r><t>京</t></r><rPh sb='0' eb='1'><t>トウ</t></rPh><phoneticPr fontId='1'/>"
    for part in parts:
        assert _text(ET.fromstring(f"<si xmlns='{NS['m']}'>{part}</si>")) == "東京"


def test_split_files_give_the_rows_of_whole_ones(spark, tmp_path):
    """Made-up files: one over many tasks, others with long, quoted, missing and extra cells, or records over two lines."""
    folder = tmp_path / "bucket/raw/products"
    folder.mkdir(parents=True)
    header = "product_id,department_id,department,product_name\n"
    texts = {
        "large + one.csv": header + "".join(f'{n},{n % 9},"a, ""b""",name {n}\n' for n in range(20_000)),
        "odd.csv": "﻿" + header.replace("\n", ",note\r\n") + "1,2,,\r\n,,,,\r\n\r\n3,4,x,y,z,more\r\n5,\"\",\" d \"," + "x" * 200_000 + ",é\r\n",
        "two lines.csv": header + '7,1,food,"a\nb"\n8,1,food,c\n',
        "blanks.csv": header + "9,1,food,c\n  \n10,1,food,d\n",
        "header.csv": header,
    }
    for name, text in texts.items():
        (folder / name).write_bytes(text.encode())
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "64kb")
    try:
        whole, split = ScannedZone(spark, str(tmp_path)), ScannedZone(spark, str(tmp_path), split_from=1)
    finally:
        spark.conf.set(setting, before)
    rows = lambda z: sorted(map(tuple, z.rows(PRODUCTS).collect()), key=repr)
    assert len(rows(whole)) > 20_000 and rows(split) == rows(whole)
    sheets = lambda z: sorted(map(tuple, z.file_sheets().collect()), key=repr)
    assert sheets(split) == sheets(whole)
    large = split._cells.filter("cells[0] = '19999'").first()["file_id"]
    from pyspark.sql import functions as F
    assert split._cells.filter(F.col("file_id") == large).select(F.spark_partition_id()).distinct().count() > 4
