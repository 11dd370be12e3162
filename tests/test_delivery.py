"""Test reading, validating and loading delivered files. The invalid lines are synthetic."""

import gzip
import zipfile
from datetime import datetime
from decimal import Decimal

import pytest

from depotflow.plans.loads import (
    ChangedFileError,
    load_folder,
    read_loaded_rows,
    quarantine_rejected,
    read_rejected_lines,
)
from depotflow.sources.delivery import Delivery
from depotflow.sources.files import read_delivery, unpack_archive
from depotflow.sources.layouts import LAYOUTS
from tests.compare import collect_rows
from tests.stops import stopped_at_commit
from tests.tables import to_export_lines, create_df

SALES_HEADER = "date,warehouse,code,sku,quantity,cogs"
STOCK_HEADERS = [field.header for field in LAYOUTS["stock"].fields]


def create_delivery(spark, files):
    return Delivery(create_df(spark, "export_lines", to_export_lines(files)))


def test_rejected_lines_report_first_matching_reason(spark):
    reasons = {
        "2025-01-05,W,007,0123,1,2.50": None,
        '"2025-01-05 10:00:00","W, ""east""",,"",-0.5,': None,
        "": None,
        "2025-01-05,W,P,S,1": "malformed",
        '2025-13-05,"W,P,S,1,2': "malformed",
        "2025-02-30,W,P,S,1,2": "value",
        "2025-01-05,W,P,S, 1,2": "value",
        "2025-01-05,W,P,S,1,2.505": "value",
        SALES_HEADER: "value",
    }
    files = {
        "sales/1.csv": ["\ufeff" + SALES_HEADER, *reasons],
        "sales/2.csv": [SALES_HEADER + ",code", '"'],
        "sales/3.csv": [SALES_HEADER.upper(), "x"],
        "staff/1.csv": [SALES_HEADER, "x"],
    }
    delivery = create_delivery(spark, files)
    expected = [
        ("sales/1.csv", n, reason)
        for n, reason in enumerate(reasons.values(), 2)
        if reason
    ]
    expected += [(name, 2, "header") for name in list(files)[1:]]
    assert collect_rows(delivery.rejected, "file_name", "line_no", "reason") == expected
    assert [row[2:] for row in collect_rows(delivery.accepted("sales"))] == [
        (datetime(2025, 1, 5), "W", "007", "0123", 1, Decimal("2.50")),
        (datetime(2025, 1, 5, 10), 'W, "east"', None, None, -0.5, None),
    ]


def test_preserves_line_numbers_across_splits_line_endings_and_compression(
    cluster_like, tmp_path
):
    lines = [f"ზ{n}" * (n % 7) for n in range(1, 2000)]
    folder = tmp_path / "in box"
    (folder / "stock").mkdir(parents=True)
    (folder / "stock/a+b é.csv").write_bytes("\n".join(lines).encode())
    (folder / "stock/windows.csv").write_bytes(
        "".join(f"{line}\r\n" for line in lines).encode()
    )
    (folder / "stock/z.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    names = ["stock/a+b é.csv", "stock/windows.csv", "stock/z.csv.gz"]
    lines_df = read_delivery(cluster_like, str(folder))
    assert collect_rows(lines_df) == to_export_lines(dict.fromkeys(names, lines))


def test_archive_round_trips_through_part_files(cluster_like, tmp_path):
    lines = [("sales/=%2F.csv", n, f"line {n}") for n in (2, 3, 4, 5, 6, 10, 11, 29)]
    unpack_archive(
        create_df(cluster_like, "export_lines", lines),
        f"{tmp_path}/in",
        lines_per_piece=5,
    )
    lines_df = read_delivery(cluster_like, f"{tmp_path}/in")
    assert collect_rows(lines_df.filter("line_text != ''")) == lines
    assert len(list(tmp_path.rglob("part-*"))) == 4


def test_forward_fills_warehouse_within_each_file(spark):
    header_lines = ["Closing stock", "", ",".join(STOCK_HEADERS)]
    first_file = [
        *header_lines,
        "A,,,,,,9,9",
        ",P1,,,,,1,1",
        "B,P2,,,,,oops,1",
        ",P3,,,,,1,1",
    ]
    delivery = create_delivery(
        spark,
        {"stock/1.csv": first_file, "stock/2.csv": [*header_lines, ",P4,,,,,1,1"]},
    )
    expected = [("P1", "A"), ("P3", "A"), ("P4", None)]
    assert collect_rows(delivery.stock_rows(), "code", "warehouse") == expected
    assert collect_rows(delivery.as_tables()["closing_stock"], "row_no", "code") == [
        (5, "P1"),
        (7, "P3"),
    ]


def test_reads_stock_report_from_workbook(spark, tmp_path):
    shared_strings = "".join(f"<si><t>{header}</t></si>" for header in STOCK_HEADERS)
    shared_strings += (
        '<si><r><t>Pan 12", </t></r><r><t>red</t></r><rPh><t>hint</t></rPh></si>'
    )
    header = "".join(f'<c t="s"><v>{index}</v></c>' for index in range(8))
    product = (
        '<c r="B6"><v>1001</v></c><c r="C6"><v>2.105918673785E12</v></c>'
        '<c r="D6" t="s"><v>8</v></c><c r="G6"><v>34.930000000000007</v></c>'
    )
    rows = (
        f'<row r="3">{header}</row><row r="4"><c t="inlineStr"><is><t>A</t></is></c></row>'
        f'<row r="6">{product}</row>'
    )
    (tmp_path / "stock").mkdir()
    with zipfile.ZipFile(tmp_path / "stock/report.xlsx", "w") as archive:
        for name, content in {
            "workbook.xml": '<sheets><sheet xmlns:r="urn:r" r:id="first"/></sheets>',
            "_rels/workbook.xml.rels": '<Relationship Id="first" Target="/xl/data.xml"/>',
            "sharedStrings.xml": shared_strings,
            "data.xml": f"<sheetData>{rows}</sheetData>",
        }.items():
            archive.writestr(f"xl/{name}", f'<part xmlns="urn:sheet">{content}</part>')
    (tmp_path / "stock/~$report.xlsx").write_text("lock")
    delivery = Delivery(read_delivery(spark, str(tmp_path)))
    values = (
        "A",
        "1001",
        "2105918673785",
        'Pan 12", red',
        None,
        None,
        Decimal("34.93"),
        None,
    )
    assert collect_rows(delivery.stock_rows()) == [("stock/report.xlsx", 6, *values)]
    assert delivery.rejected.isEmpty()


def test_unreadable_workbook_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.xlsx").write_text("not a zip file")
    with pytest.raises(Exception, match="cut.xlsx is not a readable workbook"):
        read_delivery(spark, str(tmp_path)).count()


def test_reloading_a_file_is_idempotent(spark, store):
    lines = [SALES_HEADER, "2025-01-05,W,P,S,1,2", "2025-01-05,W,P,S,1,2", "cut"]
    load_folder(store, create_delivery(spark, {"sales/1.csv": lines}), "sales")
    delivery = create_delivery(spark, {"sales/1.csv": lines, "sales/2.csv": lines})
    for _ in range(2):
        loaded = collect_rows(
            load_folder(store, delivery, "sales"), "file_name", "line_no"
        )
        rejected = collect_rows(read_rejected_lines(store), "file_name", "line_no")
        assert loaded == [
            (f"sales/{file}.csv", line) for file in (1, 2) for line in (2, 3)
        ]
        assert rejected == [("sales/1.csv", 4), ("sales/2.csv", 4)]


def collect_codes_and_reasons(store):
    return collect_rows(read_loaded_rows(store, "sales"), "code"), collect_rows(
        read_rejected_lines(store), "reason"
    )


@pytest.mark.parametrize("stop", [1, 2])
def test_changed_file_raises_or_is_replaced_atomically(spark, store, stop):
    old = create_delivery(spark, {"sales/1.csv": [SALES_HEADER, ",W,old,S,1,2", "cut"]})
    new = create_delivery(
        spark, {"sales/1.csv": [SALES_HEADER, ",W,P,S,x,2", ",W,new,S,1,2"]}
    )
    load_folder(store, old, "sales")
    with pytest.raises(ChangedFileError, match="sales/1.csv"):
        load_folder(store, new, "sales")
    with stopped_at_commit(stop, committed=True):
        load_folder(store, new, "sales", replace=True)
    assert collect_codes_and_reasons(store) == ([("old",)], [("malformed",)])
    load_folder(store, new, "sales", replace=True)
    assert collect_codes_and_reasons(store) == ([("new",)], [("value",)])


def test_fixing_header_removes_file_from_quarantine(spark, store):
    for header in (SALES_HEADER.upper(), SALES_HEADER):
        load_folder(
            store,
            create_delivery(spark, {"sales/1.csv": [header, ",W,P,S,1,2"]}),
            "sales",
        )
    assert collect_codes_and_reasons(store) == ([("P",)], [])


def test_file_can_be_loaded_after_validation_only_run(spark, store):
    delivery = create_delivery(
        spark, {"sales/1.csv": [SALES_HEADER, ",W,P,S,1,2", "cut"]}
    )
    quarantine_rejected(store, delivery)
    load_folder(store, delivery, "sales")
    quarantine_rejected(store, delivery)
    assert collect_codes_and_reasons(store) == ([("P",)], [("malformed",)])
