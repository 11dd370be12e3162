"""Static XLSX package parts (ECMA-376) and helpers for zipping rendered sheets into a workbook."""

import re
import shutil
import zipfile
from collections.abc import Callable, Sequence
from enum import IntEnum
from typing import BinaryIO

_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_SHEET_XMLNS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_XMLNS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_XMLNS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_INVALID_XML_PATTERN = re.compile("[\x00-\x08\x0b-\x1f\ufffe\uffff]")


class Style(IntEnum):
    """Cell format indexes, matching the order of `cellXfs` in the styles part."""

    PLAIN = 0
    TITLE = 1
    HEADING = 2
    PERCENT = 3
    AMOUNT = 4
    INPUT = 5


_STYLES_XML = f"""<styleSheet xmlns="{_SHEET_XMLNS}">
<fonts count="3">
<font><sz val="11"/><name val="Calibri"/></font>
<font><b/><sz val="18"/><name val="Calibri"/></font>
<font><b/><sz val="11"/><name val="Calibri"/></font>
</fonts>
<fills count="4">
<fill><patternFill patternType="none"/></fill>
<fill><patternFill patternType="gray125"/></fill>
<fill><patternFill patternType="solid"><fgColor rgb="FFDDE5EE"/></patternFill></fill>
<fill><patternFill patternType="solid"><fgColor rgb="FFFFF4C2"/></patternFill></fill>
</fills>
<borders count="1"><border><left/><right/><top/><bottom/><diagonal/></border></borders>
<cellStyleXfs count="1"><xf numFmtId="0" fontId="0" fillId="0" borderId="0"/></cellStyleXfs>
<cellXfs count="6">
<xf xfId="0"/>
<xf xfId="0" fontId="1" applyFont="1"/>
<xf xfId="0" fontId="2" fillId="2" applyFont="1" applyFill="1"/>
<xf xfId="0" numFmtId="9" applyNumberFormat="1"/>
<xf xfId="0" numFmtId="3" applyNumberFormat="1"/>
<xf xfId="0" fillId="3" applyFill="1" applyProtection="1"><protection locked="0"/></xf>
</cellXfs>
</styleSheet>"""


def get_sheet_name(sheet_no: int) -> str:
    """Return the tab name for a 1-based sheet number."""
    return f"Order {sheet_no}"


def build_sheet_part(content: str) -> bytes:
    """Wrap sheet content in a `worksheet` XML document, escaping invalid XML characters."""
    content = _INVALID_XML_PATTERN.sub(lambda match: f"_x{ord(match[0]):04X}_", content)
    return f'{_XML_DECLARATION}<worksheet xmlns="{_SHEET_XMLNS}">{content}</worksheet>'.encode()


def zip_workbook(
    target: BinaryIO, sheet_openers: Sequence[Callable[[], BinaryIO]]
) -> None:
    """Stream sheet parts into an XLSX archive, opening them one at a time."""
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED, compresslevel=3) as archive:
        for name, part_xml in _build_package_parts(
            range(1, len(sheet_openers) + 1)
        ).items():
            with archive.open(name, "w") as entry:
                entry.write((_XML_DECLARATION + part_xml).encode())
        for sheet_no, open_sheet in enumerate(sheet_openers, 1):
            with open_sheet() as sheet, archive.open(
                f"xl/worksheets/sheet{sheet_no}.xml", "w"
            ) as entry:
                shutil.copyfileobj(sheet, entry)


def _build_package_parts(sheet_numbers: range) -> dict[str, str]:
    """Build the non-worksheet package parts for the given sheets, keyed by archive path."""

    def render_per_sheet(template: str) -> str:
        return "".join(
            template.replace("#", str(sheet_no)) for sheet_no in sheet_numbers
        )

    content_types_xml = render_per_sheet(
        f'<Override PartName="/xl/worksheets/sheet#.xml" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/>'
    )
    relationships_xml = render_per_sheet(
        f'<Relationship Id="rId#" Type="{_RELATIONSHIPS_XMLNS}/worksheet" Target="worksheets/sheet#.xml"/>'
    )
    sheets_xml = "".join(
        f'<sheet name="{get_sheet_name(n)}" sheetId="{n}" r:id="rId{n}"/>'
        for n in sheet_numbers
    )
    return {
        "[Content_Types].xml": f"""<Types xmlns="{_PACKAGE_XMLNS}/content-types">
<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>
<Default Extension="xml" ContentType="application/xml"/>
<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>
<Override PartName="/xl/styles.xml" ContentType="{_CONTENT_TYPE_PREFIX}.styles+xml"/>
{content_types_xml}
</Types>""",
        "_rels/.rels": f"""<Relationships xmlns="{_PACKAGE_XMLNS}/relationships">
<Relationship Id="rId1" Type="{_RELATIONSHIPS_XMLNS}/officeDocument" Target="xl/workbook.xml"/>
</Relationships>""",
        "xl/workbook.xml": f"""<workbook xmlns="{_SHEET_XMLNS}" xmlns:r="{_RELATIONSHIPS_XMLNS}">
<sheets>{sheets_xml}</sheets>
<calcPr fullCalcOnLoad="1"/>
</workbook>""",
        "xl/_rels/workbook.xml.rels": f"""<Relationships xmlns="{_PACKAGE_XMLNS}/relationships">
<Relationship Id="styles" Type="{_RELATIONSHIPS_XMLNS}/styles" Target="styles.xml"/>
{relationships_xml}
</Relationships>""",
        "xl/styles.xml": _STYLES_XML,
    }
