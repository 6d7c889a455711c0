"""Factories for synthetic API responses and ridership files used in tests."""

import csv
import io
import json
import zipfile
from xml.sax.saxutils import escape

from buslake.operators.ridership import HEADERS
from tests.support import after_noon

HEADER_NAMES = list(HEADERS)
ABSENT = object()

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def _apply_overrides(defaults: dict, changes: dict) -> dict:
    return {
        key: value
        for key, value in {**defaults, **changes}.items()
        if value is not ABSENT
    }


def make_vehicle(**changes) -> dict:
    defaults = {
        "p": 1,
        "t": "12:05",
        "a": True,
        "ta": "2024-10-28T15:00:00Z",
        "py": -23.5,
        "px": -46.6,
    }
    return _apply_overrides(defaults, changes)


def make_line(**changes) -> dict:
    defaults = {"c": "1001-10", "cl": 7, "sl": 1, "lt0": "CENTRO", "lt1": "BAIRRO"}
    return _apply_overrides({**defaults, "qv": 4, "vs": [make_vehicle()]}, changes)


def poll(**changes) -> dict:
    return _apply_overrides({"hr": "12:00", "l": [make_line()]}, changes)


def make_stop(**changes) -> dict:
    defaults = {
        "cp": 501,
        "np": "Praça Um",
        "ed": "Rua A, 10",
        "py": -23.51,
        "px": -46.61,
    }
    return _apply_overrides({**defaults, "vs": [make_vehicle()]}, changes)


def make_prediction_entry(**changes) -> dict:
    return _apply_overrides({"codigo_linha": 7, "previsoes": [make_stop()]}, changes)


def _serialize_body(body: object) -> str | None:
    return body if body is None or isinstance(body, str) else json.dumps(body)


def make_document(name: str, body: object, offset_seconds: float = 0) -> dict:
    """Build a `position_files` or `prediction_files` row."""
    return {
        "file_name": f"{name}.json",
        "captured_at": after_noon(offset_seconds),
        "body": _serialize_body(body),
    }


def make_api_response(
    request_id: int, endpoint, body: object, status: int | None = 200, **columns
) -> dict:
    """Build an `api_responses` row."""
    request = {
        "request_id": request_id,
        "attempt": 1,
        "run_at": after_noon(0),
        "endpoint": endpoint.path,
    }
    return {**request, "http_status": status, "body": _serialize_body(body), **columns}


def ridership_row(total: object = 135, **changes) -> list:
    values = ["01/03/2024", "G1", "L1", "Viação Um", "100110 - CENTRO", 100, 20, total]
    return list({**dict(zip(HEADERS.values(), values)), **changes}.values())


def make_csv_bytes(rows: list[list]) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue().encode()


def _build_relationships_xml(**targets: str) -> str:
    relationships = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_id.rstrip("12")}" Target="{target}"/>'
        for rel_id, target in targets.items()
    )
    return f"<Relationships>{relationships}</Relationships>"


def make_workbook_bytes(
    rows: list[list], first_row: int = 3, inline: bool = False
) -> bytes:
    """Build a workbook with `rows` in its first sheet, stored as `sheet2.xml`. None omits the cell."""
    shared_strings = []

    def build_cell_xml(address: str, value: object) -> str:
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        text_runs = (
            f"<r><t>{escape(value[:2])}</t></r><r><t>{escape(value[2:])}</t></r>"
        )
        if inline:
            return f'<c r="{address}" t="inlineStr"><is>{text_runs}</is></c>'
        shared_strings.append(f"<si><t>{escape(value)}</t></si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    sheet_data = ""
    for row_number, row in enumerate(rows, first_row):
        non_null_cells = [
            (chr(65 + index), value)
            for index, value in enumerate(row)
            if value is not None
        ]
        cells = "".join(
            build_cell_xml(f"{column}{row_number}", value)
            for column, value in non_null_cells
        )
        sheet_data += f'<row r="{row_number}">{cells}</row>'
    sheets = '<sheet r:id="worksheet2"/><sheet r:id="worksheet1"/>'
    parts = {
        "_rels/.rels": _build_relationships_xml(officeDocument="xl/workbook.xml"),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            worksheet1="worksheets/sheet1.xml",
            worksheet2="/xl/worksheets/sheet2.xml",
            sharedStrings="sharedStrings.xml",
        ),
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{sheet_data}</sheetData></worksheet>'
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(shared_strings)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_monthly_file(
    file_id: int, content: bytes, folder: str = "north", extension: str = "xls"
) -> dict:
    """Build a `ridership_files` row. A higher `file_id` gives a later `fetched_at`."""
    file_name = f"Consolidado 03-Março-2024.{extension}"
    fetch_metadata = {"file_id": file_id, "fetched_at": after_noon(file_id)}
    return {
        **fetch_metadata,
        "folder": folder,
        "file_name": file_name,
        "file_bytes": content,
    }
