"""Read cell values from the first sheet of an OOXML workbook using the standard library."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from functools import lru_cache
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Exceptions that reading a truncated, encrypted or otherwise corrupt workbook can raise.
CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

_MAX_COLUMNS = 16_384
_STREAMING_THRESHOLD_BYTES = 1 << 18
_ESCAPED_CONTROL_PATTERN = re.compile("_x(00[01][0-9A-Fa-f]|005[Ff])_")


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship targets, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    rels = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, f"_rels/{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        rels[rel.attrib["Id"]] = rels[posixpath.basename(rel.attrib["Type"])] = target
    return rels


def _get_first_sheet_id(workbook: Element) -> str:
    sheet = workbook.findall("{*}sheets/{*}sheet")[0]
    return {key.rpartition("}")[2]: value for key, value in sheet.attrib.items()}["id"]


def _parse_string_item(item: Element) -> str:
    """Return the text of a plain or rich text item, excluding phonetic hints."""
    if len(item) == 1 and item[0].tag.endswith("}t"):
        text = item[0].text or ""
    else:
        runs = item.findall("{*}t") or item.findall("{*}r/{*}t")
        text = "".join(run.text or "" for run in runs)
    if "_x" not in text:
        return text
    return _ESCAPED_CONTROL_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


@lru_cache(maxsize=1 << 16)
def _parse_column_index(address: str) -> int:
    column_number = 0
    for letter in address.rstrip("0123456789"):
        column_number = column_number * 26 + int(letter, 36) - 9
    if not 1 <= column_number <= _MAX_COLUMNS:
        raise ValueError(f"no such cell: {address}")
    return column_number - 1


def _parse_row_cells(row: Element, shared_strings: list[str]) -> dict[int, str]:
    namespace = row.tag.removesuffix("row")
    value_tag = f"{namespace}v"
    inline_tag = f"{namespace}is"
    column_index, values = -1, {}
    for cell in row.findall(f"{namespace}c"):
        address, cell_type = cell.get("r"), cell.get("t")
        column_index = (
            column_index + 1 if address is None else _parse_column_index(address)
        )
        if cell_type == "inlineStr":
            text = "".join(map(_parse_string_item, cell.findall(inline_tag)))
        elif (text := cell.findtext(value_tag)) and cell_type == "s":
            text = shared_strings[int(text)]
        elif text and cell_type == "b":
            text = str(text == "1")
        if text:
            values[column_index] = text
    return values


def _iter_elements(archive: zipfile.ZipFile, part: str) -> Iterator[Element]:
    """Iterate over a part's fully parsed elements.

    Large parts are streamed, which is slower but keeps memory usage low.
    """
    if archive.getinfo(part).file_size <= _STREAMING_THRESHOLD_BYTES:
        return ElementTree.fromstring(archive.read(part)).iter()
    return (element for _, element in ElementTree.iterparse(archive.open(part)))


def iter_first_sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield each stored row's 1-based number and its non-empty cells by 0-based column index."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        if corrupt_part := archive.testzip():
            raise zipfile.BadZipFile(f"damaged part: {corrupt_part}")
        workbook_part = _read_relationships(archive, "")["officeDocument"]
        rels = _read_relationships(archive, workbook_part)
        shared_strings = []
        if rels.get("sharedStrings") in archive.namelist():
            items = ElementTree.fromstring(archive.read(rels["sharedStrings"]))
            shared_strings = [_parse_string_item(item) for item in items]
        sheet_part = rels[
            _get_first_sheet_id(ElementTree.fromstring(archive.read(workbook_part)))
        ]
        row_no = 0
        for row in _iter_elements(archive, sheet_part):
            if row.tag.endswith("}row"):
                row_no, cells = int(row.get("r", row_no + 1)), _parse_row_cells(
                    row, shared_strings
                )
                row.clear()
                yield row_no, cells
