"""Test order intake from returned workbooks, from cell parsing to confirmations.

All workbooks are synthetic.
"""

import io
import os
import zipfile
from datetime import datetime, timedelta

import pytest

from depotflow import Store, cli
from depotflow.plans import intake
from depotflow.queries import orders
from depotflow.sinks.forms import BranchConfirmations
from depotflow.sinks.labels import GEORGIAN_LABELS
from depotflow.sources.returns import unpack_returned_workbooks
from tests.compare import REFERENCE_SQL, assert_same_rows, connect_duckdb, collect_rows
from tests.small_chain import TABLES, ENTERED_AT
from tests.tables import create_flow, create_df, write_tables

LATER_ENTERED_AT = ENTERED_AT + timedelta(microseconds=1)


def cell(address, value):
    """Build a cell's XML from a string, a number, or raw XML bytes that follow the address."""
    if isinstance(value, str):
        value = f' t="inlineStr"><is><t>{value}</t></is>'.encode()
    xml_fragment = (
        value.decode()
        if isinstance(value, bytes)
        else f"><v>{'' if value is None else value}</v>"
    )
    return f'<c r="{address}"{xml_fragment}</c>'


def build_form_sheet(title, *lines, order_column="O"):
    headers = (GEORGIAN_LABELS["code"], GEORGIAN_LABELS["requested_qty"])
    rows = [
        f'<row r="{n}" hidden="1">{cell(f"C{n}", code)}{cell(f"{order_column}{n}", qty)}</row>'
        for n, (code, qty) in enumerate([headers, *lines], 21)
    ]
    return f'<sheetData><row r="1">{cell("A1", title)}</row>{"".join(rows)}</sheetData>'


def workbook(*sheets):
    """Build an XLSX file as bytes, with the sheet parts numbered in reverse tab order."""
    sheet_ids = range(len(sheets), 0, -1)
    tabs = "".join(f'<sheet xmlns:r="urn:r" r:id="{n}"/>' for n in sheet_ids)
    relationships = "".join(
        f'<Relationship Id="{n}" Target="sheet{n}.xml"/>' for n in sheet_ids
    )
    parts = {
        "workbook.xml": f"<sheets>{tabs}</sheets>",
        "_rels/workbook.xml.rels": relationships,
    }
    parts |= {f"sheet{n}.xml": sheet for n, sheet in zip(sheet_ids, sheets)}
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        for name, content in parts.items():
            archive.writestr(f"xl/{name}", f'<part xmlns="urn:sheet">{content}</part>')
    return buffer.getvalue()


def write_tables_with_workbooks(tmp_path, *files):
    return write_tables(tmp_path, TABLES | {"returned_workbooks": list(files)})


def test_assigns_status_to_every_filled_cell_and_unreadable_file(spark, tmp_path):
    cases = {
        ("P1", 0): (0, "entry"),
        ("P1", "-2.5"): (-2.5, "entry"),
        ("P2 ", b"><f>2*6</f><v>12</v>"): (12, "entry"),
        ("P2", 6): (6, "superseded"),
        ("P2", "six"): (None, "not_a_number"),
        ("P3", " 6"): (None, "not_a_number"),
        ("P3", b' t="b"><v>1</v>'): (None, "not_a_number"),
        ("P3", b' t="e"><v>#REF!</v>'): (None, "not_a_number"),
        (1001, 3): (3, "no_code"),
        ("", "x"): (None, "no_code"),
    }
    first_workbook = workbook(
        "",
        build_form_sheet("North", *cases, ("P4", "")),
        build_form_sheet("South", ("P5", 1)),
    )
    unreadable_files = {
        "null": None,
        "empty": b"",
        "cut": first_workbook[:-30],
        "_shifted": workbook(build_form_sheet("North", ("P1", 1), order_column="P")),
        "half sound": workbook(build_form_sheet("North", ("P1", 1)), "<unclosed>"),
    }
    data_dir = write_tables_with_workbooks(
        tmp_path,
        ("orders/9.xlsx", ENTERED_AT, first_workbook),
        (
            "orders/1.xlsx",
            LATER_ENTERED_AT,
            workbook(build_form_sheet("North", ("P2", None))),
        ),
        ("ზ%2F", ENTERED_AT, workbook(build_form_sheet("north", ("P1", 1)))),
        *[
            (name, LATER_ENTERED_AT, content)
            for name, content in unreadable_files.items()
        ],
    )
    expected = [
        (
            "orders/9.xlsx",
            2,
            row_no,
            "north",
            None if status == "no_code" else code,
            ENTERED_AT,
            qty,
            status,
        )
        for row_no, ((code, _), (qty, status)) in enumerate(cases.items(), 22)
    ]
    expected += [("orders/9.xlsx", 3, 22, "north", "P5", ENTERED_AT, 1, "entry")]
    expected += [("ზ%2F", 1, 22, None, "P1", ENTERED_AT, 1, "unknown_branch")]
    expected += [
        (name, 0, 0, None, None, LATER_ENTERED_AT, None, "unreadable")
        for name in unreadable_files
    ]
    assert_same_rows(
        collect_rows(orders.collect_workbook_orders(spark, data_dir)), expected
    )


def test_collect_orders_is_idempotent_and_corrections_supersede(spark, store):
    chain = create_flow(spark, TABLES).chain

    for name, qty, expected in (
        ("a", 1, [("a", "entry")]),
        ("b", 2, [("a", "superseded"), ("b", "entry")]),
    ):
        file = (name, ENTERED_AT, workbook(build_form_sheet("South", ("P1", qty))))
        unpack_returned_workbooks(
            create_df(spark, "returned_workbooks", [file]), store.path(name)
        )
        for _ in range(2):
            cells_df = intake.collect_orders(
                store.path(name), store, chain, GEORGIAN_LABELS
            )
            assert collect_rows(cells_df, "file_name", "status") == expected
    assert collect_rows(store.table("workbook_entries").read(), "requested_qty") == [
        (2,)
    ]


def test_orders_are_aggregated_validated_queued_and_confirmed(spark, tmp_path):
    north = build_form_sheet("North", ("P3", 4), ("P3", 6), ("P2", 19), ("P6", 2))
    south = build_form_sheet("South", ("P3", 5), ("P1", 1))
    data_dir = write_tables_with_workbooks(
        tmp_path,
        ("9", ENTERED_AT, workbook(north)),
        ("10", ENTERED_AT, workbook(south)),
    )
    confirmed_df = orders.order_intake_run(spark, data_dir)
    north_value = 180 / 70 * 80
    south_value = 18 / 10 * 16
    outlook = {
        "north": (north_value, 1300 - north_value),
        "south": (south_value, 13 - south_value),
    }
    expected = [
        ("north", "P3", "9", ENTERED_AT, 10, 3, 12, 10, None, 2, 7, 3),
        ("north", "P2", "9", ENTERED_AT, 19, 5, 18, 0, "over_available", None, 0, 0),
        ("north", "P6", "9", ENTERED_AT, 2, None, None, 0, "blocked", None, 0, 0),
        ("south", "P3", "10", ENTERED_AT, 5, 2, 12, 5, None, 1, 5, 0),
        ("south", "P1", "10", ENTERED_AT, 1, 1, 12, 1, "broken_box", 1, 1, 0),
    ]
    assert_same_rows(
        collect_rows(confirmed_df), [(*row, *outlook[row[0]]) for row in expected]
    )


def test_end_to_end_intake_preserves_published_output_after_failed_run(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path, TABLES)
    inbox = tmp_path / "in box"
    output_dir = f"{tmp_path}/out"
    cli.main(
        ["forms", "--tables", data_dir, "--output", f"{tmp_path}/forms", "--workbooks"]
    )
    form_path = Store.published(spark, f"{tmp_path}/forms/workbooks").path(
        "North Depot - north.xlsx"
    )
    inbox.mkdir()

    def fill_form_and_run_intake(qty):
        qty_cell = b'<c s="5"><v>%d</v></c>' % qty
        with zipfile.ZipFile(form_path) as blank, zipfile.ZipFile(
            inbox / "a+b.xlsx", "w"
        ) as filled:
            for name in blank.namelist():
                filled.writestr(
                    name, blank.read(name).replace(b'<c s="5"/>', qty_cell, 1)
                )
        os.utime(inbox / "a+b.xlsx", (0, 1735819200))
        cli.main(
            [
                "intake",
                "--input",
                str(inbox),
                "--tables",
                data_dir,
                "--output",
                output_dir,
            ]
        )

    fill_form_and_run_intake(24)
    monkeypatch.setattr(BranchConfirmations, "publish", None)
    with pytest.raises(TypeError):
        fill_form_and_run_intake(12)
    result = Store.published(spark, output_dir)
    assert collect_rows(result.table("pick_list").read()) == [
        ("north", "P1", 1, 24, 24, 0, 2, 0)
    ]
    confirmed_df = BranchConfirmations(spark, result.path("confirmations")).read()
    assert collect_rows(confirmed_df, "file_name", "entered_at") == [
        ("a+b.xlsx", datetime(2025, 1, 2, 9))
    ]


def test_sample_confirmations_match_reference_sql(spark, sample_dir):
    """Compare with the DuckDB reference queries, given the same orders as `requests` rows."""
    confirmed = orders.order_intake_run(spark, sample_dir).toArrow()
    cells = orders.collect_workbook_orders(spark, sample_dir).toArrow()
    assert len(set(cells["status"].to_pylist())) == 6
    with connect_duckdb(sample_dir) as connection:
        connection.register("cells", cells)
        connection.register("confirmed", confirmed)
        connection.sql("""
            CREATE OR REPLACE VIEW requests AS
            SELECT row_number() OVER (ORDER BY file_name, code) AS request_id, *
            FROM (SELECT branch, code, file_name, entered_at, sum(requested_qty) AS requested_qty
                  FROM cells WHERE status = 'entry' GROUP BY ALL)""")

        for name in (
            "review_branch_orders",
            "request_exceptions",
            "central_pick_list",
            "branch_summary",
        ):
            connection.sql(f"CREATE TABLE {name} AS {REFERENCE_SQL[name]}")
        expected = connection.sql(
            """
            SELECT r.* EXCLUDE (request_id), line_no, l.available_qty, coalesce(l.accepted_qty, 0),
                   reason, queue_no, coalesce(shipped_qty, 0), coalesce(short_qty, 0),
                   projected_value, max_fill
            FROM requests r
            LEFT JOIN (FROM review_branch_orders WHERE is_valid IS NOT NULL) l USING (branch, code)
            LEFT JOIN request_exceptions USING (branch, code)
            LEFT JOIN central_pick_list USING (branch, code) JOIN branch_summary USING (branch)"""
        )
        assert_same_rows(
            connection.sql("FROM confirmed").fetchall(), expected.fetchall()
        )
