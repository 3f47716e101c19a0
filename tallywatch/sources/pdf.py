"""Render plain text as a PDF document."""

import textwrap

# A4 page size in points. Text is 10-point Courier, which every PDF viewer provides.
_PAGE_BOX = b"[0 0 595 842]"
_TEXT_START = b"BT /F1 10 Tf 14 TL 56 786 Td "
_FONT = (
    b"<< /Type /Font /Subtype /Type1 /BaseFont /Courier /Encoding /WinAnsiEncoding >>"
)
_LINE_LENGTH = 80
_LINES_PER_PAGE = 52

_FONT_CHARACTERS = bytes(range(256)).decode("cp1252", "ignore")
# Matches any character that the font does not support.
UNSUPPORTED_CHAR_PATTERN = (
    "[^" + "".join(rf"\u{ord(character):04x}" for character in _FONT_CHARACTERS) + "]"
)


def text_to_pdf(text: str) -> bytes:
    """Render text as a PDF with line wrapping and pagination.

    Unsupported characters are rendered as ``\\uXXXX`` escapes rather than dropped.
    """
    printable = text.encode("cp1252", "backslashreplace").decode("cp1252")
    lines = [
        line.replace("\\", "\\\\")
        .replace("(", "\\(")
        .replace(")", "\\)")
        .encode("cp1252")
        for paragraph in printable.splitlines() or [""]
        for line in textwrap.wrap(paragraph, _LINE_LENGTH) or [""]
    ]
    pages = [
        lines[start : start + _LINES_PER_PAGE]
        for start in range(0, len(lines), _LINES_PER_PAGE)
    ]
    page_refs = b" ".join(
        b"%d 0 R" % (4 + 2 * page_index) for page_index in range(len(pages))
    )
    objects = [
        b"<< /Type /Catalog /Pages 2 0 R >>",
        b"<< /Type /Pages /Kids [%b] /Count %d /MediaBox %b "
        % (page_refs, len(pages), _PAGE_BOX)
        + b"/Resources << /Font << /F1 3 0 R >> >> >>",
        _FONT,
    ]
    for page in pages:
        content = _TEXT_START + b"".join(b"(%b) Tj T* " % line for line in page) + b"ET"
        objects.append(
            b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (len(objects) + 2)
        )
        objects.append(
            b"<< /Length %d >>\nstream\n%b\nendstream" % (len(content), content)
        )

    body = bytearray(b"%PDF-1.4\n")
    xref = bytearray(b"xref\n0 %d\n0000000000 65535 f \n" % (len(objects) + 1))
    for object_number, content in enumerate(objects, start=1):
        xref += b"%010d 00000 n \n" % len(body)
        body += b"%d 0 obj\n%b\nendobj\n" % (object_number, content)
    trailer = b"trailer\n<< /Size %d /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\n"
    return bytes(body + xref + trailer % (len(objects) + 1, len(body)))
