"""Builders for small test inputs. All names, IDs and values in the tests are synthetic."""

import datetime
import io
import json
import sqlite3
import uuid
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from chargehouse.lake import tables as lake_tables
from chargehouse.storage.table import Table

PLANNING_TABLES = (
    lake_tables.POSTAL_AREAS,
    lake_tables.ROAD_POSTS,
    lake_tables.EVSE_USAGE,
)
BASE_DATETIME = datetime.datetime(2022, 11, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_SPREADSHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

Rows = Iterable[Sequence | Mapping]


def make_arrow_table(table: Table, rows: Rows) -> pa.Table:
    """Build an Arrow table from tuples in column order or mappings (missing keys become null)."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.types.items()}
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(table.columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, table: Table | str, rows: Rows) -> DataFrame:
    table_def = Table("rows", table) if isinstance(table, str) else table
    return spark.createDataFrame(make_arrow_table(table_def, rows))


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with its own database so that its views do not affect other tests."""
    session = spark.newSession()
    database = f"test_{uuid.uuid4().hex}"
    session.sql(f"CREATE DATABASE {database}")
    session.catalog.setCurrentDatabase(database)
    return session


def make_date(day: int) -> datetime.date:
    return BASE_DATETIME.date() + datetime.timedelta(days=day - 1)


def make_datetime(minutes: float) -> datetime.datetime:
    """Return `BASE_DATETIME` (2022-11-01) offset by the given number of minutes."""
    return BASE_DATETIME + datetime.timedelta(minutes=minutes)


def make_timestamp_str(minutes: float) -> str:
    return f"{make_datetime(minutes):%Y%m%d-%H%M%S}"


def make_status_rows(*samples: tuple[str | None, str | None, str | None]) -> list[dict]:
    """Build status rows from (EVSE ID, timestamp, status) tuples, with `seq` in input order."""
    return [
        {
            "seq": seq,
            "operator_id": "OP",
            "evse_id": evse_id,
            "stamp": timestamp,
            "evse_status": status,
        }
        for seq, (evse_id, timestamp, status) in enumerate(samples)
    ]


def make_status_file(
    timestamp: str, *records: tuple[str, str], page: int = 0, landed: float = 0
) -> tuple:
    """Build a raw status file as (name, landing time, JSON) from (EVSE ID, status) records."""
    status_records = [
        {"EvseID": evse_id, "EVSEStatus": status} for evse_id, status in records
    ]
    operator = {
        "OperatorID": "OP",
        "OperatorName": "Operator",
        "EVSEStatusRecord": status_records,
    }
    return (
        f"status_{timestamp}_{page:03d}.json",
        make_datetime(landed),
        json.dumps({"EVSEStatuses": [operator]}),
    )


def make_zip(members: Mapping[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_xlsx(rows: Sequence[Sequence], shared_strings: bool = True) -> bytes:
    """Build an XLSX file with `rows` on its first sheet, omitting cells that are None."""
    strings: list[str] = []

    def render_cell(address: str, value: object) -> str:
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if not shared_strings:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(strings) - 1}</v></c>'

    def render_row(row_number: int, values: Sequence) -> str:
        cells = (
            render_cell(f"{chr(ord('A') + i)}{row_number}", value)
            for i, value in enumerate(values)
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    return make_xlsx_from_xml(
        "".join(render_row(n, values) for n, values in enumerate(rows, 1)), strings
    )


def make_xlsx_from_xml(sheet_rows: str, strings: Sequence[str] = ()) -> bytes:
    """Build an XLSX file from raw row XML.

    The first sheet is deliberately stored as `sheet2.xml` to simulate reordered sheets.
    """
    sheet_template = f'<worksheet xmlns="{_SPREADSHEET_NAMESPACE}"><sheetData>{{}}</sheetData></worksheet>'
    members = {
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>'
            '<sheet name="Counters" r:id="rId2"/><sheet name="Legend" r:id="rId1"/>'
            "</sheets></workbook>"
        ),
        "xl/_rels/workbook.xml.rels": (
            '<Relationships><Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="rId2" Target="/xl/worksheets/sheet2.xml"/></Relationships>'
        ),
        "xl/worksheets/sheet1.xml": sheet_template.format(
            '<row r="1"><c r="A1"><v>1</v></c></row>'
        ),
        "xl/worksheets/sheet2.xml": sheet_template.format(sheet_rows),
    }
    if strings:
        members["xl/sharedStrings.xml"] = (
            f'<sst xmlns="{_SPREADSHEET_NAMESPACE}">{"".join(strings)}</sst>'
        )
    return make_zip(members)
